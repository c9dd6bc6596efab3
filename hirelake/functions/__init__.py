"""Scalar column expressions for row-level rules. All of them run in the JVM."""
