"""I/O for input tables, CSV files, output tables and scratch space."""
