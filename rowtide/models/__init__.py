"""Models trained on ingested historical data and feed traffic."""
