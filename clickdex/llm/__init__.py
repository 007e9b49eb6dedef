"""Operators that prepare training data for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string. A null id is a valid id that sorts before all others.
- Rows with the same id but different text are distinct documents. Rows with the same id and text get the same result.
- Operators that return documents pass other columns through, overwriting any that share a name with an output
  column. Findings, indexes and reports contain only their documented columns.
- Empty input produces an empty result with the usual schema.
- Text of any length that fits in a Spark row is processed without truncation.
"""
