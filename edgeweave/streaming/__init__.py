"""streaming of edgeweave."""
