"""Built-in jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)``, returns a DataFrame and never modifies ``data_dir``. Jobs that
write accept an ``output`` directory; by default, output goes to shared scratch storage and is kept
for the lifetime of the application. Rerunning a job with the same ``output`` resumes from the
existing state.
"""
