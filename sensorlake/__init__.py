"""Streaming ingestion, lakehouse maintenance and analytics for sensor telemetry, built on PySpark."""

from sensorlake.session import build_session
from sensorlake.settings import Settings

__all__ = ["Settings", "build_session"]
