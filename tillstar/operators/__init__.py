"""Reusable relational building blocks: deduplication and versioning, dense
keys and running totals, item-set counting and graph components."""
