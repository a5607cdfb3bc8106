"""Entry points for all reports and jobs. Each takes a SparkSession and a directory of input tables.

Jobs that write tables accept an optional ``output_dir``. By default they use a new directory
under the session's ``spark.checkpoint.dir``, which is kept until the application exits.
"""
