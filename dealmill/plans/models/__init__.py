"""Models that impute missing catalog data. Each is saved with its held-out metrics and a baseline for comparison."""
