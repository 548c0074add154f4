"""Column-level building blocks: quality rules and time buckets."""
