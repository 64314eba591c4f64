"""Delay and service-alert analytics for a transit network, on Spark."""

__version__ = "0.1.0"
