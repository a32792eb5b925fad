"""Air quality data on Spark: bronze files, silver Parquet, daily marts and reports on them."""

__version__ = "0.1.0"
