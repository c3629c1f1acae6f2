"""Reading tables and delimited text, and publishing results."""
