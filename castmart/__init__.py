"""A Spark warehouse for periodic snapshots of live broadcasts and their games."""
