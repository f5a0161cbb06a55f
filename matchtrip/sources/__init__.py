"""Declared schemas, raw table access, file readers and writers."""

from matchtrip.sources.tables import RawTables

__all__ = ["RawTables"]
