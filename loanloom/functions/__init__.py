"""Column expressions shared by the operators. All use only built-in Spark functions."""
