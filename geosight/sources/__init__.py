"""Schemas, table readers and file sinks."""
