"""Data quality checks. Checks return their results as rows and never fail a load."""
