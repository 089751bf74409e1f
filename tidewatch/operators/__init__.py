"""DataFrame-to-DataFrame operators, parameterised by keys, ordering columns and durations."""
