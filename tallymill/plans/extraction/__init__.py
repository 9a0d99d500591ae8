"""Jobs that build indicator files from decoded report pages and manually entered global values."""
