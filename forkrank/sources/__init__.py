"""Readers and writers: project tables, JSON documents, id lists and rating CSVs."""
