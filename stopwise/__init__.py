"""Public transport analytics on Spark: builds a time-varying graph and reports from daily feeds."""

__version__ = "0.1.0"
