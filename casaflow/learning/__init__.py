"""Spark ML models. Each can be saved to a new directory, reloaded and used to score new data."""
