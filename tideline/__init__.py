"""Dataset synchronisation and versioned file tables on Apache Spark."""

__version__ = "0.1.0"
