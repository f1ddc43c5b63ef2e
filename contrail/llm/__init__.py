"""Preparation of text corpora for language-model training: language, quality,
duplicates, contamination, licences, tokens, scores and nearest neighbours.

Every operator is a function from DataFrame to DataFrame. ``queries`` applies
each one to the tables of a corpus folder.
"""
