"""Predefined jobs that combine sources, operators and storage.

Each job takes a Spark session and ``data_dir``, a directory of input tables (see ``dataset.Dataset``), and
returns a DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
