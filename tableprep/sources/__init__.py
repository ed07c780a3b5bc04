"""Table, CSV and export-line readers and writers."""
