"""Structured Streaming jobs that fold snapshots and deliveries in as they arrive."""
