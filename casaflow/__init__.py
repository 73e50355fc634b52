"""Property-listing data jobs on Apache Spark: history loads, portal refreshes, search and valuation."""

__version__ = "0.1.0"
