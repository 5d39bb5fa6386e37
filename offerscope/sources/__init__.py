"""Readers and writers: snapshot history, landed responses, CSV export."""
