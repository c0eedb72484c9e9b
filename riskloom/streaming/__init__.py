"""Structured Streaming jobs: the detector, stream deduplication and the alert monitor."""
