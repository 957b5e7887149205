"""Assign people to capacity-limited groups based on their ranked preferences, using Spark."""

__version__ = "0.1.0"
