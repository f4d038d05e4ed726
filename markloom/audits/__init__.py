"""Data quality checks on the raw records, for errors that silently cost students marks."""
