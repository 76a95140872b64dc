"""Migrate an inventory database from a legacy schema to a new one and reconcile the two using Spark."""

__version__ = "0.1.0"
