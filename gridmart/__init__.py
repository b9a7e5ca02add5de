"""Cleaning and dimensional loading of an electricity distributor's feeds on Apache Spark."""

__version__ = "0.1.0"
