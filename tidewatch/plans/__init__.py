"""Execution utilities: partitioning ordered data into slices and managing shared scratch storage."""
