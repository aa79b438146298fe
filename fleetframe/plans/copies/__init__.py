"""Copy request planning: backup selection, volume assignment and file paths."""
