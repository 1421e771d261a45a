"""Readers and writers: typed tables, documents, the message topic, JDBC."""
