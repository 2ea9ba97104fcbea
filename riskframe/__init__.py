"""Clean, profile, score and monitor credit-card accounts with Apache Spark."""

__version__ = "0.1.0"
