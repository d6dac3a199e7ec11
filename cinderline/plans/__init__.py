"""Jobs and queries, organized by subject area.

Most consist of a DataFrame transformation and a `(spark, data_dir)` entry point that runs it on the input tables in a
directory. Entry points that persist output also take a `target` directory.
"""
