"""Readers and writers: source tables, broker envelopes, landing files and binary records."""
