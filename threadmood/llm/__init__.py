"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack and shard.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty. A null id, language or source is treated as a regular value.
- Text is never truncated, regardless of length.
- Every row counts as a document, including duplicate rows and rows with duplicate ids.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. When an operator passes them
  through, its output columns replace input columns of the same name.
"""
