"""User-supplied SQL run against a single table, multiple targets or the whole fleet."""
