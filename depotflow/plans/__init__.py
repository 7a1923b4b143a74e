"""Reports and jobs that take a SparkSession and a data directory and return a DataFrame.

Reports are read-only. Jobs also take ``output_dir`` and write their tables there, overwriting those
of earlier runs. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
