"""DataFrame-to-DataFrame operators.

Operators do not read or write tables; `casaflow.jobs` handles table I/O. Operators that iterate or reuse
an intermediate result materialise it in the shared scratch directory.
"""
