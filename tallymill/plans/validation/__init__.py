"""Pre-load validation of market files."""
