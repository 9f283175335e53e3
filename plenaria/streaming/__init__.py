"""Structured Streaming ingest of landed roll-call documents."""
