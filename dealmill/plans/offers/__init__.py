"""Jobs that clean, compact and profile the log of offer sightings."""
