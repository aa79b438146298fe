"""Activity metrics from database and request polls."""
