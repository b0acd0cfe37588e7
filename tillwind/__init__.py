"""Tillwind: point-of-sale and weather analytics for a food-truck business, on PySpark."""

__version__ = "0.1.0"
