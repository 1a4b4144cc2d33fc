"""Structured Streaming jobs: running revenue, hourly windows, late-line
quarantine, keyed upserts, drop alerts and latest stock per pair."""
