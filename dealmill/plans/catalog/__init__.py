"""Jobs that load, validate and maintain the seven catalog tables."""
