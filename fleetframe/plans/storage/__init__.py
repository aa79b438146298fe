"""Snapshots, persisted state, post-load SQL and the file cache."""
