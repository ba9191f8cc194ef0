"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``. For a module ``NAME.py``, ``NAME_sql.py`` defines the exact
expected results as DuckDB reference queries, which the tests compare with the job output.
"""
