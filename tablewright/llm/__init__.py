"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
other columns); :mod:`tablewright.llm.queries` applies them to whole tables.
"""
