"""Icelane: score polar sea corridors from ice, cargo, distance saved and sanctions, on Spark."""

__version__ = "0.1.0"
