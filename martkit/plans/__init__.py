"""The shop's jobs. Each ``*_job(spark, source_dir, ...)`` reads the source tables
from ``source_dir`` (one ``<table>.parquet`` per table) and returns a DataFrame."""
