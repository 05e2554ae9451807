"""Column expressions and small formulas. Nothing here triggers a Spark job."""
