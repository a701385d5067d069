"""Fund price monitoring and client position reporting on Apache Spark."""

__version__ = "0.1.0"
