"""Principals, roles, grants and owners."""
