"""Column expressions: words and lines, UTC time buckets, and JSON."""
