"""Text corpus preparation for language model training: filtering, deduplication, counting and mixing.

Operators take a table of documents with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference never affect it. When an operator returns full rows, an output
  column overwrites any input column of the same name.

Nothing outside this subpackage depends on it.
"""
