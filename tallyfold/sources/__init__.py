"""Data sources and sinks: stored tables, CSV files, landed CSV lines and published results."""
