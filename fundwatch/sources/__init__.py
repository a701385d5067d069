"""Schema definitions and table I/O for files and SQL databases."""
