"""Spark SQL expression builders for text, labels and numbers."""
