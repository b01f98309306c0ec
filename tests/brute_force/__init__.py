"""Record-by-record reference implementations of the jobs in plain Python, using no library code."""
