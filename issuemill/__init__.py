"""Reporting, repair, permission and backup jobs for issue-tracker data, on PySpark."""

__version__ = "0.1.0"
