"""shopflow: a Spark-native warehouse for a shop's clickstream and database change feed.

Raw behaviour-log lines and database change records are validated, corrected and
routed with Spark DataFrame, SQL and Structured Streaming jobs:

* ``operators`` hold DataFrame-to-DataFrame building blocks (parsing, flag
  correction, splitting, visitor logic, routing, dimension upserts).
* ``plans`` hold the batch reports and backfills built from those blocks.
* ``streaming`` holds the long-running jobs with checkpoints and exactly-once sinks.
* ``sources`` read the landed tables and write or read topic directories.
* ``functions`` hold the column expressions shared by all of them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
