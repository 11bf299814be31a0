"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns and
handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- A null ``doc_id`` is a valid ID and sorts last.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
"""
