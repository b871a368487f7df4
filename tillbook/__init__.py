"""Tillbook consolidates a retail chain's sales and order statuses into tested KPI tables on Spark."""

__version__ = "0.1.0"
