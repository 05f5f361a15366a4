"""Starmart: a workforce and payroll warehouse on Spark, and the table operators it is built from."""

__version__ = "0.1.0"
