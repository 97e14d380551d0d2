"""Text corpus preparation for language-model training: filtering, deduplication and tokenisation.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
all operators handle edge cases the same way:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Each input row produces one output row, and empty input produces empty output.
- Where order matters, rows sort by ascending ``doc_id`` with nulls last. Rows with the same id are
  distinguished and ordered by a hash of their text. Rows with the same id and text count as one
  document: they get the same result and are not deduplicated against each other.
- Other columns may have any name and any value. An output column replaces an input column of the
  same name.

The rest of Tallywatch does not depend on this package.
"""
