"""Column expressions: all are native Spark expressions, evaluated inside whole-stage codegen."""
