"""Data sources and sinks: extracts, the event feed and stored tables."""
