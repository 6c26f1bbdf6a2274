"""functions of hearth."""
