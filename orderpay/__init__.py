"""Sales-order and payment analytics on Spark.

The library reads the landed order feed (semicolon CSV) and payment feed
(JSON Lines), types them under fixed schemas, and builds the reports a sales
operations team asks for: orders whose payment was declined although the
anti-fraud check did not flag them, status profiles, customer rankings,
data-quality audits, approximate summaries and streaming versions of the
ingestion and reports.

Every function takes and returns Spark DataFrames (or writes tables) and is
built from native Spark expressions, so the same code runs on a laptop or a
cluster. No function creates a session or collects a table to the driver.
"""

__version__ = "0.1.0"
