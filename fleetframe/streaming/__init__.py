"""Structured Streaming entry points. Each resumes on restart without losing or duplicating rows."""
