"""Structured Streaming jobs: incremental buckets, alerts and summary maintenance."""
