"""queries of edgeweave."""
