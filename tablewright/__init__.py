"""tablewright: warehouse-modelling and product-analytics jobs on Spark.

The package turns raw league box scores and a website's page-hit log into the
tables an analytics team maintains: cumulative dimensions, type-2 slowly
changing dimensions, a property graph, deduplicated facts, compact activity
encodings (date lists, 32-bit masks, monthly metric arrays), growth accounting,
retention curves, traffic dashboards and page-to-page journey timings.

Layout:

- ``functions``: column expressions (tiers, channels, minutes, bit masks, JSON).
- ``operators``: lazy ``DataFrame -> DataFrame`` building blocks, one module
  per modelling family.
- ``sources``: table readers and the sinks that store snapshots (partition
  overwrite, upsert, replace, key checks, resumable progress logs).
- ``plans``: the named jobs, each reading the source tables from a folder and
  composing operators and sinks.
- ``streaming``: Structured Streaming jobs that keep the same results current
  from the page-hit stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
