"""Shared column expressions: time arithmetic in UTC, exact rounding, JSON documents, text."""
