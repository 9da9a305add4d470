"""Named jobs. Each is a function of ``(spark, data_dir)`` (plus keyword parameters) that reads
the tables it needs from ``data_dir`` and returns its result as a DataFrame."""
