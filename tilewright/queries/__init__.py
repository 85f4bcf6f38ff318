"""Built-in queries over a folder of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. If its result can be expressed in plain SQL, the same
module defines a reference query named ``<NAME>_SQL``. The reference is a brute-force DuckDB implementation,
independent of the library's algorithms, and the tests compare the query's output against it.
"""
