"""Customer-value analytics for retail invoice lines, on PySpark."""

__version__ = "0.1.0"
