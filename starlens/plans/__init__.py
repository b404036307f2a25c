"""Load plans: batch jobs that import dumps, build the warehouse and keep it up to date."""
