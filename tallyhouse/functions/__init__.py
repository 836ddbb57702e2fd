"""Column expressions for cell parsing, decimal arithmetic, classification and message rendering."""
