"""Readers for stored tables, text and CSV files, and broker topics."""
