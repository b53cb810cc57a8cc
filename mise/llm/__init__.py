"""Operators that turn a raw text corpus into training data, each over whole DataFrames.

A word is a longest run of characters other than the space and the ASCII controls 9 to 13; all
operators that count words share this definition.
"""
