"""Structured Streaming jobs: keep store collections in sync with pushed snapshots."""
