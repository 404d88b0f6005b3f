"""Column expressions used by the operators. All are built-in Spark expressions, so they
run inside whole-stage code generation with no Python in the data path."""
