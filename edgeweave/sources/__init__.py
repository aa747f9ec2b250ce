"""sources of edgeweave."""
