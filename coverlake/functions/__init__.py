"""Column expressions. All use only built-in Spark functions and take their input columns by name."""
