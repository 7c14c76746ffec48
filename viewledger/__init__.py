"""Spark-based ingestion, storage and analytics for daily snapshots of channel and video statistics."""

__version__ = "0.1.0"
