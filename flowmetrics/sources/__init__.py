"""Readers of the operational tables, database snapshots, exports and uploaded files."""
