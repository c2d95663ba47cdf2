"""Tillhouse: PySpark data pipelines for a multi-channel retail lakehouse."""

__version__ = "0.1.0"
