"""Prepare text for language model training: archive, filter, deduplicate, shard and pack.

Nothing else in the library imports this package. Its operators take and return DataFrames, and
``wattlake.llm.queries`` applies each of them to the tables in a data folder.
"""
