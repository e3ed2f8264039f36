"""Doorward: detection and analytics for login and network events, on Spark."""

__version__ = "0.1.0"
