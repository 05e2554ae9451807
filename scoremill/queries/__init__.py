"""Predefined reports and jobs over a lender's data directory.

Every query is a function ``(spark, data_dir) -> DataFrame`` that uses the default settings. Queries that write results
also accept ``output``, the path of a new folder; if omitted, they use a new folder under ``spark.checkpoint.dir`` and
log its path. The ``*_sql`` modules provide reference implementations in DuckDB SQL, which the tests compare against
the queries.
"""
