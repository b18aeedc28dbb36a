"""Operators that turn a raw text corpus into training data.

Filters, near-duplicate detection, decontamination, mixing, tokenisation and
search.  Nothing else in the library imports this subpackage.
"""
