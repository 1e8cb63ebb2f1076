"""Whole-table jobs of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``. Each job reads
the tables it needs, runs the operators and returns the result as a DataFrame (jobs
whose purpose is to write data write it under the session's shared checkpoint folder
and return a scan of what they wrote). Beside each job, a ``*_SQL`` constant states the
same result in DuckDB SQL over views named after the tables; tests compare the two.
"""
