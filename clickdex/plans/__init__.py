"""Ready-made queries. Each takes a session and the folder of the input tables, and returns a DataFrame.

A query that stores something takes an optional path for it, and otherwise uses a new scratch folder.
"""
