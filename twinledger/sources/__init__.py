"""Readers of the export tables and raw files, lookup loaders and result writers."""
