"""Writing results: working folders, published tables and idempotent merges into tables."""
