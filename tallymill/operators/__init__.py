"""Core transformations: functions that take DataFrames and catalogue entries and return DataFrames."""
