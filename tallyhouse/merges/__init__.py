"""Incremental merges that apply new batches to stored tables without a full rebuild.

Each merge is a function of a stored table and a batch. Its accompanying job writes the initial
table if the lake does not have one yet, merges the delivered batches, and returns the table.
"""
