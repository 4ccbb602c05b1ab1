"""Operators that prepare a corpus of documents for training language models.

Each takes a DataFrame with ``doc_id`` and ``text``. :mod:`rackpulse.llm.documents` describes their
shared edge-case handling, and :mod:`rackpulse.llm.queries` applies them to the tables in a data
directory.
"""
