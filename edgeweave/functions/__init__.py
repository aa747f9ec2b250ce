"""functions of edgeweave."""
