"""tableworks: record-keeping jobs on Spark.

DataFrame-in, DataFrame-out jobs for four kinds of operational records:

* a sales warehouse load from CSV-shaped extracts, with a category report
  (:mod:`tableworks.plans.sales`),
* a university gradebook with constraint checks, maintenance and reports
  (:mod:`tableworks.plans.gradebook`, :mod:`tableworks.plans.attendance`),
* a device catalog kept as text lines (:mod:`tableworks.plans.catalog`),
* stemmed full-text search over notes (:mod:`tableworks.plans.search`),
* a bank ledger replayed in batch or as a stream (:mod:`tableworks.plans.ledger`,
  :mod:`tableworks.streaming`).

Every job is declared with the DataFrame API so Catalyst can push filters and
prune columns down to the Parquet scans; Python runs on executors only where
the semantics need it (stemming and the ordered ledger fold).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
