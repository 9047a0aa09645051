"""Batch jobs that load extracted snapshots into the star schema and maintain its integrity."""
