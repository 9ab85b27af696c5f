"""Declared schemas, raw-table readers and stage/result writers."""
