"""Rating prediction and recommendation as Spark jobs."""

__version__ = "0.1.0"
