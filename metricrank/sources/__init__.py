"""Readers and writers for any Hadoop-compatible file system."""
