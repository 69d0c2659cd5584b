"""Models trained on warehouse data. Each takes ``(spark, folder)`` like a report, and trains and predicts on Spark."""
