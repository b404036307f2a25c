"""I/O for dump files, table stores, scratch space, bulk-load files and databases."""
