"""Account analytics on Spark.

Daily account snapshots and post tables go in; follower ranks, engagement
rates, period-over-period changes, leaderboards, trend series, post feeds and
weekly reports come out.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so the same code serves a handful
of accounts or a cluster-sized table.

Layout:

* ``sources``   - reading and writing tables (Parquet, CSV, JDBC) and upserts.
* ``functions`` - column expressions: safe ratios, labels, localised names.
* ``operators`` - table-level transformations (snapshots, metrics, posts,
  groups, weekly report pieces, ingestion).
* ``plans``     - ready-made jobs that read a folder of tables and return the
  result of one report or maintenance run.
* ``streaming`` - Structured Streaming jobs over landed fetch files.
"""

__version__ = "0.1.0"
