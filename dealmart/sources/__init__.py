"""Data sources and sinks: feeds, the store and export formats."""
