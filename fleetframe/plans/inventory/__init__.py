"""Server inventory: instances, properties, versions and registry groups."""
