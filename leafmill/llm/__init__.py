"""Pipeline steps that turn a document corpus into training data for language models.

Unless documented otherwise, operators take DataFrames with a bigint ``doc_id`` and a string ``text`` column.
"""
