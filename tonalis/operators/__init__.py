"""Per-post and grouped DataFrame operators."""
