"""Whole jobs over the credit tables.

Each ``*_job(spark, data_dir)`` function reads the tables it needs from
``data_dir`` (one ``{table}.parquet`` per table) and returns a DataFrame.
"""
