"""Readers and writers for the lake's layers. Paths may be on any Hadoop-compatible file system."""
