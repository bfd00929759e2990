"""Data sources and sinks: extracts, databases, stored tables, exports and backups."""
