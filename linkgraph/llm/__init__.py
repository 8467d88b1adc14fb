"""Preparing a text corpus for language-model training.

Each module holds one operator on a table of documents (or conversations);
``jobs`` applies them to the tables of a data folder.
"""
