"""sources of hearth."""
