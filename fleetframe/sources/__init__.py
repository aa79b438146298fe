"""Readers and writers for tables, databases, snapshots, persisted state and delivery sinks."""
