"""Jobs that ingest files into the input tables and export the store in the same format."""
