"""strata: batch, streaming and ML analytics jobs written as PySpark DataFrame plans.

The package is a set of plain functions from DataFrames to DataFrames, grouped by the
kind of data they handle (text, comments, page views, weather, access logs, link graphs,
orders, message streams and colour/temperature models). Importing it starts no session.

Layout:

- ``functions``  column expressions shared by several jobs (tokenizing, strict parsing,
  colour conversion, report formatting);
- ``sources``    readers and writers for text, JSON, CSV, page-count files, keyed tables
  and message streams;
- ``operators``  the jobs themselves, one module per domain;
- ``plans``      whole-table jobs of ``(spark, data_dir)`` that read the Parquet tables
  and run the operators; used by the command line and the benchmarks;
- ``streaming``  incremental versions of the aggregations kept in a checkpointed,
  replayable update log.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
