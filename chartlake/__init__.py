"""A PySpark data lake for daily video charts: raw responses, Bronze, Silver and a Gold star schema."""

__version__ = "0.1.0"
