"""Readers and writers for market tables, CSV directories and versioned outputs."""
