"""tidemark: raw landing files -> keyed order table -> summary tables, on Spark.

The library turns JSON Lines files that keep arriving in a landing area into a
keyed, upserted Parquet table registered in the Spark catalog, and rolls a
partitioned trip table up into stored summaries.  Every step is a DataFrame
plan (joins, aggregations, windows, partitioned writes) so that Catalyst and
adaptive execution choose the physical strategy at any data size.
"""

__version__ = "0.1.0"
