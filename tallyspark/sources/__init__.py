"""Readers and writers: the raw tables, text, delimited and Avro files."""
