"""Read raw crawler data and write tables atomically."""
