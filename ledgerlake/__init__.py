"""ledgerlake: company-filing analytics on Spark.

Loads company-facts documents (XBRL financial facts per company) into an
insert-only raw fact table, reconciles competing tags and restatements into one
value per company and calendar quarter, derives fourth quarters from annual
totals, and builds income statements, balance series, revenue timelines and
data-quality reports. Every operator is a DataFrame -> DataFrame function that
runs over all companies at once.

Layout:
  functions/  Column -> Column helpers (keys, frames, periods).
  sources/    readers of tables, text lists and company-facts documents; fetching.
  operators/  reconciliation, timeline, statements, checks and audits.
  plans/      end-to-end jobs of (spark, base_dir) that read the stored tables.
  streaming/  the recurring incremental load on Structured Streaming.
"""

__version__ = "0.1.0"
