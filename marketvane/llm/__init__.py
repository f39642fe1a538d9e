"""Text corpus preparation for language-model training: cleaning, search, mixing and sharding.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Operators that add columns preserve all other input columns, regardless of name. An input
  column with the same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
