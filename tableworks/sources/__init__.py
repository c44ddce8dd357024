"""Readers and writers: raw tables, CSV extracts, catalog text files, table layouts, JDBC."""
