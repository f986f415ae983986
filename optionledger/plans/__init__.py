"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`. Each job has a `<job>.sql` file next to its
module, containing an equivalent DuckDB query that the tests use as a reference.
"""
