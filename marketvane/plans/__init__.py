"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

A job with an `output_dir` argument runs eagerly and writes its tables and reports there. The others
return a lazily evaluated result. Each module has a `<module>_sql` counterpart with equivalent
DuckDB queries, which the tests use as reference implementations.
"""
