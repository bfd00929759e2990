"""Streaming jobs that incrementally update result tables as input files arrive.

Each job streams one table, processes any new files and returns the stored result. Rerun it with
the same target to ingest more files or to resume after an interruption.
"""
