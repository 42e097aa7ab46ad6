"""retailvault: versioned retail warehouse tables built from raw feeds on Spark.

The library turns raw order events, till lines, invoice extracts, stock snapshots,
forecast files, attribute feeds, partner store lists and currency files into
slowly changing (type 2) history tables, fulfilment reports and post-load
quality checks.  Every job is a composition of DataFrame operators so that
Catalyst plans it and the work scales with the cluster.

Layout
------
functions/   column expressions (ids, text, times, numbers)
operators/   DataFrame -> DataFrame building blocks (history, keys, lookups, ...)
sources/     readers and writers (tables, delimited files, JDBC, landing)
plans/       end-to-end jobs; each public job takes (spark, data_dir)
streaming/   Structured Streaming versions of the incremental loads
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
