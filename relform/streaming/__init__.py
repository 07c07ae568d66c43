"""Jobs that follow a table as it grows."""
