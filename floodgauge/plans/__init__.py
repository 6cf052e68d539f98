"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query runs an operator or a job on the directory's inputs. Jobs write their tables to a new
scratch directory under ``spark.checkpoint.dir``, and the query returns their output.
"""
