"""Audits across files, the store and the data dictionary."""
