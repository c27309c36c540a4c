"""Column expressions: numbers, feature vectors, CSV cells, JSON fields and metrics."""
