"""ledgerlens: annual financial-statement analytics on Spark.

The package loads yearly archives of regulatory filings (standardised
statements of listed companies) into ledger tables, reconciles account labels
that differ between companies, checks the data for gaps, duplicates and
inconsistencies, and computes comparable indicators such as return on equity,
financial margin, efficiency, year-over-year and compound growth.

Layout:

- ``functions``: Column expressions (ratios, rounding, growth, dates, labels).
- ``sources``: table, archive and CSV readers and writers.
- ``operators``: reusable DataFrame-to-DataFrame steps (filters, concept
  tagging, panels, version selection, broadcast guards).
- ``plans``: end-to-end jobs, each a function of ``(spark, root, ...)`` that
  reads the tables under ``root`` and returns a DataFrame.
- ``streaming``: Structured Streaming jobs over landing archives and the
  filing index.
"""

__all__ = ["schema", "session"]
