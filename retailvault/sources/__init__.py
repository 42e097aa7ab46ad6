"""Readers and writers: columnar tables, delimited files, JDBC and landing folders."""
