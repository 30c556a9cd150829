"""Readers and writers: input tables, track files, stored tables and job outputs."""
