"""Read and write MySQL dumps, the tracker's native backup format, without a database."""
