"""Predefined jobs. Each takes a Spark session and an input directory and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with a DuckDB SQL reference
implementation that is not designed to scale; the tests compare the two.
"""
