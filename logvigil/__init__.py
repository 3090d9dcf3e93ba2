"""Anomaly detection for web-server access logs on Apache Spark."""

__version__ = "0.1.0"
