"""Deployable jobs. Each takes its input, output and state locations as arguments."""
