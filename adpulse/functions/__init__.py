"""Column-expression builders: every function returns a ``Column`` (or adds
columns to a DataFrame) built from built-in Spark SQL functions only, so the
work stays inside whole-stage code generation."""
