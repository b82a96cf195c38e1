"""PySpark match analytics for 5v5 draft games."""

__version__ = "0.1.0"
