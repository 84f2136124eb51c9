"""Operators that turn raw crawls and documents into clean training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the raw tables of a folder.
"""
