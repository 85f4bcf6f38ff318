"""Column expressions: geometry, text parsing, wall-clock time, ordering and statistics."""
