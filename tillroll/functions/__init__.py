"""Column expressions: exact money arithmetic, date parsing, derived values
and content hashes. All are built from Spark's own functions, so they stay
inside whole-stage code generation."""
