"""Column expressions for text, URLs, listing features, typed values and HTML element selection."""
