"""Multi-step jobs that write tables: refresh, snapshots, rollups, validation and merges."""
