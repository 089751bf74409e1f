"""Event-stream analytics on PySpark: running aggregates, windows, timers and patterns."""

__version__ = "0.1.0"
