"""Predefined queries over a survey data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries run the analyses and jobs on the directory's tables with default parameters. A query that
writes files uses a new scratch directory and returns the rows it wrote.
"""
