"""tollgate: audited ingestion, rule-based quality and time-bucketed summaries on Spark."""

__version__ = "0.1.0"
