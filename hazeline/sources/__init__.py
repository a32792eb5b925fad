"""Readers and writers for every layer. Paths may be any Hadoop file system URI."""
