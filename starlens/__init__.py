"""A film and television warehouse on Spark: dump loading, star schema and OLAP reports."""
