"""Operators for preparing language-model training data from documents and web pages.

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables of a data folder.  Nothing else in the library imports this package.
"""
