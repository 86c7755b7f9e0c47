"""Preparing text and embedding collections for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each one to the
tables of an archive folder.
"""
