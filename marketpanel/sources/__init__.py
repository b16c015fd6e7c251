"""Readers and writers: day-partitioned snapshot folders, listing CSVs,
spreadsheet exports and catalog tables."""
