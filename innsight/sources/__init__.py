"""Readers and writers: files, JDBC, the message log and published tables."""
