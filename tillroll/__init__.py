"""tillroll: a Spark-native retail sales warehouse.

The library loads invoice CSV exports with audited full refreshes, cleans them into a
star schema (customers, products, timestamps and invoice lines), builds revenue and
best-seller reports, and guards every stage with data-quality gates. Every operator is a
plain function from DataFrames to DataFrames built from Spark's own expressions, so
Catalyst can prune, push down and plan it for any cluster size.

Layout:
  functions/  column expressions: date cleaning, casts, surrogate keys, exact money sums
  sources/    staged uploads, the CSV dialect, table storage and loads
  operators/  staging, dimensions and fact, reports, profiles and quality checks
  plans/      whole jobs over a folder of source tables: load, transform, report, gates
  streaming/  incremental ingest and running revenue with Structured Streaming
"""

__version__ = "0.1.0"
