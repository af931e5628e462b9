"""Readers and writers: declared-schema table scans, bar conforming, reports."""
