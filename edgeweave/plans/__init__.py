"""plans of edgeweave."""
