"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text`, plus `lang` and `source` where noted. Unless documented
otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row is a separate document, so duplicate rows produce duplicate results. `doc_id` is passed through
  and may be null or non-unique.
- Other columns are ignored by reports and preserved by filters, regardless of their names.
- Empty input produces an empty result with the normal output schema.
"""
