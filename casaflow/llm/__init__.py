"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators are DataFrame transformations, and `queries` applies each to a data directory. They select only the columns
they need, so extra input columns cannot cause name collisions. Nothing else in the library imports this package.
"""
