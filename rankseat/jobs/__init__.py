"""Batch jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, the root of a ``Store``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs expressible in plain SQL have an equivalent query in ``sql/``.
"""
