"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes ``(spark, input_dir, output_dir)``, processes all files that arrived since its last run, stops, and
returns its table. Progress is checkpointed under ``output_dir``, so schedule it as often as the table needs refreshing.

Files can arrive weeks late and must still be processed, which rules out a watermark. Without one, Spark's state store
would grow without bound, so state is kept in the tables and every batch merge is idempotent and order-independent.
"""
