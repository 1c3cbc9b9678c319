"""Row-level column expressions for offers, dates, JSON strings and report cells."""
