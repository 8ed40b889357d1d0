"""Generic DataFrame operators: rollups, profiles, ranks, splits, metrics."""
