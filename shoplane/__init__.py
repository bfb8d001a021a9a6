"""shoplane: Spark jobs for a web shop's data.

The library ingests the shop's event topics, replicates the source store's
change log into a replica, validates and cleans tables against declared rules,
and builds the marts the shop reports from. Every job is a composition of
DataFrame operations; the modules are:

- ``schemas``: declared table and event specifications, and the rule profiles.
- ``sources``: Parquet, JDBC and topic readers, and the table sinks.
- ``functions``: column expressions (JSON decoding, timestamp handling,
  rounding, phone and email rules).
- ``operators``: reusable DataFrame operators (rule checks, key assignment,
  hierarchy resolution, cascades, snapshot diffs, approximate summaries).
- ``plans``: the batch jobs (marts, replication, quality reports, analytics).
- ``streaming``: the Structured Streaming jobs over the event topics and the
  change log.
"""

__all__ = ["schemas"]
