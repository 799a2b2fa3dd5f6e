"""Retail analytics on Spark: from raw point-of-sale tables to a tested warehouse and its reports."""

__version__ = "0.1.0"
