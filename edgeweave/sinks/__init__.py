"""sinks of edgeweave."""
