"""Entry points that expose every report and job as a function of ``(spark, data_dir)`` with default parameters.

``data_dir`` contains the tables in :data:`touchline.sources.schemas.TABLE_SCHEMAS`. Jobs write any output to a new
directory under ``spark.checkpoint.dir``; call :mod:`touchline.jobs` directly to choose the output path.
"""
