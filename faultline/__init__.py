"""Faultline turns equipment failure logs into tables, reports and models on Apache Spark."""

__version__ = "0.1.0"
