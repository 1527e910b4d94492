"""pitchlake: football league data refined on Spark.

Fetched web pages and scraped match rows go through bronze, silver and gold
Parquet layers, stored by match week, into a league table mart and a player
statistics mart, with reports, data-quality checks and streaming upkeep of
the same tables. Every step is a lazy DataFrame transformation.
"""

__version__ = "0.1.0"
