"""Journey, cost and attribution analytics for ad-impression logs on Apache Spark."""

__version__ = "0.1.0"
