"""Spark ML models trained on the fact table. Features are computed in Spark on the full dataset."""
