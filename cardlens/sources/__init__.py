"""I/O for source files, raw tables, the warehouse, databases and HTTP endpoints."""
