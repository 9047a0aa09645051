"""Structured Streaming jobs that process snapshots as they land in the raw layer."""
