"""Market prices and economic indicators on Apache Spark, from raw feeds to fact tables, reports and models."""

__version__ = "0.1.0"
