"""Spark-native engine for refreshing a wiki link graph and ranking outdated pages.

The package ingests monthly dumps of pages, page links and category memberships,
merges them into keyed production tables, scores every page by how far it is
ahead of the pages it links to, and publishes the most outdated page of the
largest categories.  Every step is a DataFrame transformation; I/O happens only
at the edges (``sources``) and in the end-to-end jobs (``plans``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
