"""Readers and writers: input tables, text files, stored tables and scratch space."""
