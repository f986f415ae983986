"""Vehicle option cost and profit pipelines on Apache Spark, from file ingestion to reporting."""

__version__ = "0.2.0"
