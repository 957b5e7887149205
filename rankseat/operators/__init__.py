"""DataFrame-in, DataFrame-out operators on persons, groups and placements."""
