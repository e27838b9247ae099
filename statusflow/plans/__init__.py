"""End-to-end jobs.  Each public job takes ``(spark, data_dir, **params)`` and
returns a DataFrame; jobs that store a table also write it."""
