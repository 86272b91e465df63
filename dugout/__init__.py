"""dugout: baseball box-score analytics on Spark.

Schedule and box-score documents are parsed, loaded idempotently into raw
Parquet tables, modelled as a star schema with a type-2 player history,
checked for quality and summarised into batting and pitching statistics,
standings, leaderboards and trends.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
