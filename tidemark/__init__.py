"""tidemark: change-data-capture lakehouse jobs on Spark.

Turns database change topics, partner feeds, database snapshots and supplier
file drops into raw (bronze), cleaned (silver) and aggregated (gold) tables,
with data-quality and data-contract checks and table upkeep. Everything is
expressed with the DataFrame, SQL and Structured Streaming APIs so that
Catalyst plans it and it scales out with the cluster.
"""

__version__ = "0.1.0"
