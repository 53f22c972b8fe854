"""Readers and writers: input tables, tabulation levels, stores and logs."""
