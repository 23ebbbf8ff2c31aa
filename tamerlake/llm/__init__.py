"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder.  Operators read only the columns they are told to, so
further columns of any name do no harm.
"""
