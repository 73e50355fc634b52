"""Scalar SQL expression builders.

Every function here takes Spark SQL expression strings (such as a column name) and returns
another, for use in `selectExpr`, `where`, `F.expr`, a SQL lambda or a SQL statement. The expressions use
built-in functions only, so they run in the JVM, and none of them raises on dirty input under ANSI mode.
"""
