"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions (usually column names) and returns one. Using strings lets the
same expression work in `selectExpr`, `where` and view definitions. All expressions run in the JVM
and return the same result regardless of the session time zone and ANSI mode.
"""
