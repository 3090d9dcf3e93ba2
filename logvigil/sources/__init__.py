"""Readers and writers: tables, plain files, message topics and shared scratch space."""
