"""Column-level building blocks: text normalisation, scoring and statistics."""
