"""Change data capture on Spark: publish, land, replicate and audit row changes."""

__version__ = "0.1.0"
