"""Readers and writers: store tables, file trees, feature shards and file exports."""
