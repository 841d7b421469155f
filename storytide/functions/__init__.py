"""Column expressions for JSON, text, URLs and timestamps."""
