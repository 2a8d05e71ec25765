"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null id.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input produces empty output with the same schema as for non-empty input.
"""
