"""Named queries and whole jobs over a folder of Parquet tables.

Every query function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""
