"""Scalar column functions: event parsing, tokenization, enrichment and fraud rules."""
