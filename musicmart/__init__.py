"""A music-trend warehouse on Spark. Builds tables and reports from daily charts, catalogue documents and web pages."""

__version__ = "0.1.0"
