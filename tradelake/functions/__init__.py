"""Column expressions shared by all jobs, using only built-in Spark functions."""
