"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each job module has a companion `_sql` module that independently computes the expected results
from the same tables in DuckDB SQL. The tests compare the two.
"""
