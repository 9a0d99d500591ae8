"""Row-level Spark SQL expression builders for `selectExpr`, `where` and `named_columns`."""
