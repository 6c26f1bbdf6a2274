"""plans of hearth."""
