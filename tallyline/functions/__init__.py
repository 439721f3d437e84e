"""Column expressions shared by the jobs, implemented entirely with built-in Spark functions."""
