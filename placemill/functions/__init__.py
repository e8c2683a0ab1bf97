"""Column expressions and field definitions; nothing here triggers a Spark job."""
