"""Event sequence matching. Define a ``Pattern`` and run it with ``find_matches``."""

from tidewatch.patterns.matching import EVENTS, find_matches, pair_columns, stage_events
from tidewatch.patterns.pattern import Pattern

__all__ = ["EVENTS", "Pattern", "find_matches", "pair_columns", "stage_events"]
