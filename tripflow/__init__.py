"""Taxi trip warehouse, reports and hourly demand model on PySpark."""
