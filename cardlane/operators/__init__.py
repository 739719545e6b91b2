"""DataFrame operators: validation, deduplication, staging, signals, scoring, marts and monitors."""
