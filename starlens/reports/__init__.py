"""OLAP reports and significance tests. Each takes a `Catalogue` and returns a DataFrame."""
