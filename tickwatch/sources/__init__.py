"""Readers and writers: stored feed tables, raw topic records, JSON wire format."""
