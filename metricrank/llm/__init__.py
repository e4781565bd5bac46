"""Text corpus preparation for language-model training: scan, filter, deduplicate, mix and pack.

Operators read an integer id and a text from the columns named by ``id_col`` and ``text_col``, and
output the id as ``doc_id`` in their reports. Other columns are ignored by reports and passed
through by filters, regardless of their names. Null text is treated as empty, and empty input gives
an empty result. Long documents are never truncated. Each is processed by a single task, which needs
tens of times the document's size in memory for its words, shingles or tokens.

Nothing else in the library depends on this package.
"""
