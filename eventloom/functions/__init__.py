"""Column expressions: every function here returns a pyspark Column and runs
inside whole-stage codegen (no Python UDFs)."""
