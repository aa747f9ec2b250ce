"""operators of edgeweave."""
