"""civitas: community analytics on Spark.

Turns landed governance, social and chat API data into typed dated
snapshots, models them as a dimension and fact tables, aggregates metrics
over them, checks their quality and merges a public directory keyed by
slug.  Every job is a DataFrame program; Catalyst plans it and the cluster
runs it.
"""

__version__ = "0.1.0"
