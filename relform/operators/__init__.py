"""Generic DataFrame operators: numbering, first-row dedup, lookups, checks, reports."""
