"""Writers whose output appears whole or not at all, and that are safe to run twice."""
