"""Layer jobs and reports over the trip tables.

Every public job takes ``(spark, data_dir)``: ``data_dir`` is a folder of
Parquet tables (``taxi_trips``, ``taxi_trips_v2``, ``source_files``,
``taxi_zones``).  The ``*_SQL`` constants beside each job state the same
result as DuckDB SQL over those tables registered as views; the test suite
compares the two.
"""
