"""Readers and writers for CSV files, input tables and atomically published output tables."""
