"""Operators that turn a corpus of documents and web pages into training data.

Every operator takes and returns DataFrames and works on whole tables: rule
and duplicate filters, source mixing, tokenising and packing, page text
extraction, URL filters, secret scans and language-model scores.  ``queries``
applies each of them to the named tables of a folder.
"""
