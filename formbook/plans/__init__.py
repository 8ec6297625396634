"""Entry points for jobs and reports.

Each takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame. Jobs that write output
also accept an ``output_dir``, which defaults to a new subfolder of the shared folder.
"""
