"""Operators that prepare text corpora for training language models. The rest of the library does not use them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a separate document, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Pass-through columns that share a name with an output are overwritten.
"""
