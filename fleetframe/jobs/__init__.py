"""Batch entry points that combine operators with sources and sinks."""
