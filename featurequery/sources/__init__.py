"""Readers and writers for dataset metadata, result pages, line-delimited features, stored tables and exports."""
