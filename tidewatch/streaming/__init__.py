"""Structured Streaming operators whose results do not depend on micro-batch boundaries."""
