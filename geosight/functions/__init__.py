"""Column expressions: quality scores, league flags, periods, geometry, display."""
