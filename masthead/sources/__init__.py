"""Readers and writers for files, archives, databases, web services and Spark's catalog."""
