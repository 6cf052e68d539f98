"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
takes documents with the columns ``doc_id`` (an integer) and ``text`` and follows these conventions:

- Null text is treated as an empty string.
- A document is keyed by both its id and its text, so null ids and ids shared by different texts are
  handled correctly. Null ids sort first.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
