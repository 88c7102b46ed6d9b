"""Readers and writers for the property tables, raw snapshot text and CSV result files."""
