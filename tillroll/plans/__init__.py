"""Whole jobs and named queries over a folder of source tables.

Every function here takes ``(spark, source_dir, ...)``: it reads the source tables it needs
from ``source_dir`` and returns a DataFrame (jobs also write tables, under the folder named
by ``tillroll.sources.store.warehouse_root``).
"""
