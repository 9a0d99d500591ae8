"""Jobs that profile and join the collections of the recruiting API."""
