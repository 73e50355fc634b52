"""Data sources and sinks: input tables, stored tables, the shared scratch folder and databases."""
