"""Keyed metrics, discovery documents and their delivery."""
