"""Column expressions for strict value parsing, JSON and CSV text, paths, URLs and HTML."""
