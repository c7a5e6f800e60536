"""Credit-risk analytics for portfolios of Brazilian receivables, on Apache Spark."""

__version__ = "0.1.0"
