"""Spark query plan utilities: staging, size-aware and salted joins, range partitioning and row numbering."""
