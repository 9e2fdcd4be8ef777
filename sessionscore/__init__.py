"""Purchase-intent scoring for e-commerce clickstreams, built on PySpark."""

__version__ = "0.2.0"
