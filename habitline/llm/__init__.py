"""Prepare a text corpus for training a language model: filter, deduplicate, mix and pack it.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They all follow these
conventions; operator-specific behaviour is described in each docstring:

- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Functions that return
  documents pass them through unchanged; functions that return findings drop them.
- Intermediate tables are written to ``spark.checkpoint.dir`` and survive executor loss.
"""
