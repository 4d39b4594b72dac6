"""A PySpark warehouse for road travel times, with landing, bronze, silver and gold layers and downstream analytics."""

__version__ = "0.1.0"
