"""Jobs that process raw crawler data: feed pages, detail responses and photos."""
