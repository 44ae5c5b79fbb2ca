"""Prepare text for training language models: identify, clean, filter, deduplicate and pack documents.

All operators follow these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string.
- A *word* is a sequence of characters other than ASCII whitespace, unless an operator specifies otherwise.
- Texts are processed in full regardless of length, so each text must fit in a single task.
- Operators that add columns preserve every input row, including duplicates, and all other columns.
  An input column with the same name as an output column is replaced.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so jobs can recover from the loss of any executor.

Nothing else in the library depends on this package.
"""
