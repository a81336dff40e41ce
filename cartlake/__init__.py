"""A bronze, silver and gold data lake for marketplace orders, built on PySpark."""

__version__ = "0.1.0"
