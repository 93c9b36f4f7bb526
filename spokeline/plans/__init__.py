"""Batch jobs and dataset-level entry points.

Functions named after a dataset query take ``(spark, data_dir)``, read the
Parquet tables of ``data_dir`` and return a DataFrame. Jobs that write output
put it under a fresh folder below ``spark.checkpoint.dir``.
"""
