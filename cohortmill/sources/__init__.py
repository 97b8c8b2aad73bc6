"""Readers and writers for input tables, CSV exports and job output directories."""
