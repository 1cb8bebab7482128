"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are always processed whole. A task holds one size-bounded batch, or a single oversized text.
- Every input row produces a result, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. Functions that filter or rewrite
  documents pass them through unchanged; all other functions drop them.
"""
