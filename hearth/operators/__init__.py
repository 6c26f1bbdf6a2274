"""operators of hearth."""
