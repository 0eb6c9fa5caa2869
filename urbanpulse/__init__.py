"""City open-data feeds turned into dashboard tables with Spark.

The package reads landed feed responses (air quality, rainfall, live city
snapshots and quarterly trade-area sales), validates them, keeps keyed tables
current with order-aware upserts and derives staging, intermediate and mart
tables with DataFrame operators, in batch or with Structured Streaming.

Layout:

* ``sources``   readers for landed tables, response validation, paging, landing files
* ``functions`` column expressions: lenient parsing, threshold bands, JSON helpers
* ``operators`` reusable relational steps: top row per group, keyed merges, writes
* ``plans``     the domain models, one module per feed
* ``streaming`` continuous versions of the load and refresh jobs
"""

from urbanpulse.lake import Lake

__all__ = ["Lake"]
