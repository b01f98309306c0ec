"""Built-in jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write any output to a new directory under ``spark.checkpoint.dir``, and streaming jobs stop
once they have processed all available data. :mod:`rowtide.plans.inputs` lists the input tables.
"""
