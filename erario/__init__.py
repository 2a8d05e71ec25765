"""Erário: a Spark pipeline and analytics library for the expenses of government agencies."""

__version__ = "0.1.0"
