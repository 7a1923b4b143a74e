"""Inventory and supply-chain analytics on Apache Spark."""

__version__ = "0.1.0"
