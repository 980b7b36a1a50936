"""Landed tables: declared schemas, parsing and validation, and the keyed table writers."""
