"""Volume capacity, file space usage and reclaimable space."""
