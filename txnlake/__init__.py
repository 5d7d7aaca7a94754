"""Bronze, Silver and Gold tables of financial transactions, with fraud analytics, on PySpark."""

__version__ = "0.1.0"
