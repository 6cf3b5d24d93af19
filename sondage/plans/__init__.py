"""Jobs over a data directory of Parquet tables, one function per report or table.

Each job takes ``(spark, data_dir)`` plus keyword parameters with documented defaults and returns
a DataFrame; nothing is collected except models, configuration and single aggregate values.
"""
