"""End-to-end jobs over a folder of source tables stored as
``<data_dir>/<table>.parquet``. Each job takes ``(spark, data_dir)`` and
returns a DataFrame; jobs with sinks write under the shared work folder and
return what they wrote, read back."""
