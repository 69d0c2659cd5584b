"""Batch jobs and reports.

A job takes ``(spark, input_dir, output_dir=None)``, writes under ``output_dir`` and returns a run summary. Without an
``output_dir`` it writes to a new folder under ``spark.checkpoint.dir``, which is useful for trial runs. By default
it processes the full history; ``run_dates`` or ``fetched_since`` restrict it to recent input.

A report takes ``(spark, folder)`` and returns a DataFrame. The folder may contain a loaded warehouse or only raw feeds.
"""
