"""edgeweave: combine many weighted edge-list networks into one dataset, on Spark.

Given a catalog of networks, the listing of the folder holding their
edge-list files and the files' lines, the job selects files, checks their
headers and lines, types the weights, attaches each network's provenance and
writes gzipped JSON Lines, with a quarantine of unusable lines and an audit.
Around it sit profiling, graph and streaming operators over the same records.
"""

__version__ = "0.1.0"
