"""Table jobs built from DataFrame operations."""
