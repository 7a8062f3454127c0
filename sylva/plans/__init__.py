"""Named jobs: each reads input tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
"""
