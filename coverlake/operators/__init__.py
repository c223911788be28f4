"""Generic DataFrame operators with no insurance logic. All are skew-safe: none sends all rows of a key to one task."""
