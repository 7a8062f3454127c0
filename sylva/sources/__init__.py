"""Reading and validating input tables, and writing and reading results."""
