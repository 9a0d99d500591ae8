"""I/O for input tables, output files and the store."""
