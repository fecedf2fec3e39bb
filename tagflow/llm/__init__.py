"""Prepare a text corpus for training language models: extract, filter, deduplicate and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, each operator follows these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash.
- Rows with the same id and text count as one document, and each row receives its result.
- Other columns pass through. An input column is overwritten by a result column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
