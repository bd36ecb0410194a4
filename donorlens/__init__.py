"""donorlens: donor research over political contribution filings, on Spark.

The library turns federal contribution filings, committee masters, district and
ZIP boundaries, a state voter file and a campaign's own records into one row per
donor: how much they gave, to whom, their stated employment, and what the voter
file and the campaign know about them.

Every step is a function from DataFrames to DataFrames, so callers can compose
them, inspect plans with ``explain`` and write results with any Spark sink.

Packages:

* :mod:`donorlens.sources`   -- declared input schemas, readers and writers.
* :mod:`donorlens.functions` -- column expressions: name parsing, person keys,
  amount text, spherical geometry.
* :mod:`donorlens.operators` -- the DataFrame operators (spatial join, conduit
  reattribution, profiles, lookups, report, quality checks, summaries).
* :mod:`donorlens.plans`     -- end-to-end jobs over a folder of tables.
* :mod:`donorlens.streaming` -- the same work as Structured Streaming queries
  and incremental table maintenance.
"""

__version__ = "0.1.0"
