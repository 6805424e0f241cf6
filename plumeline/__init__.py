"""Spark ingestion, reporting and analytics for environmental telemetry from industrial plants."""

__version__ = "0.1.0"
