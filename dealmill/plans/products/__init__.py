"""Jobs that extract product attributes and match ids that refer to the same product."""
