"""Reusable query patterns: checkpoints, size-aware and salted joins, top-k and running totals."""
