"""Spark jobs that match satellite fire detections to imagery and report on the results."""

__version__ = "0.1.0"
