"""Basketball shot analytics and cohort outcome models on PySpark."""

__version__ = "0.1.0"
