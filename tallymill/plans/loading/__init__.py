"""Jobs that load delivered files into the store."""
