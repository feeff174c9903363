"""Readers, writers and stores. All paths can be on any Hadoop-compatible file system."""
