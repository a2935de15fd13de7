"""Schema definitions, readers and writers for all tables."""
