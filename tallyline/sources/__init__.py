"""I/O for input tables, output tables and intermediate results."""
