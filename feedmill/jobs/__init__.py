"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs only select inputs and parameters, and delegate processing to the rest of the library. Jobs that write
tables save them to a new directory under ``spark.checkpoint.dir``, then read them back and return the result.
"""
