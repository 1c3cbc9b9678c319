"""Domain-independent DataFrame operators that tolerate heavily skewed keys."""
