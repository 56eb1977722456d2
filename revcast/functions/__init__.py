"""Column-level helpers: month labels, null and NaN rules, linear combinations."""
