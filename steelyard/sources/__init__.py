"""Table schemas, readers and loaders for raw workshop extracts."""
