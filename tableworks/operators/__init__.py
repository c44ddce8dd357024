"""Reusable DataFrame operators: numbering, key selection, constraint checks, table maintenance."""
