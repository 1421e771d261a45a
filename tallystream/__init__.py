"""tallystream: user-activity analytics on Spark.

Four workloads, written with DataFrames and Structured Streaming:

* event analytics: daily rollups with mergeable distinct-count sketches,
  day-N retention, active-user windows and lifetime-based expiry;
* change audit: replay of committed account updates into a field-level
  audit log, nightly CSV exports and an export ledger;
* dormant-user archiving: per-user activity summaries, the dormancy rule,
  an archive copy and a dated JSON report;
* outbox replication: pending rows encoded as JSON messages on a topic and
  consumed into an append-only replica and a de-duplicated keyed replica.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session", "schemas"]
