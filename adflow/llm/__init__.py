"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents, web pages or
conversations: scoring, filtering, deduplicating, cleaning, tokenizing.  The
operations take and return DataFrames and can be combined freely; the last
functions of each module apply it to a data folder.
"""
