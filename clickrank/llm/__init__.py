"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text` column. All operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- IDs should be unique, but a row with a duplicate or null ID still gets its own row in a report.
  Operator docstrings give further details where needed.

Nothing else in the library imports this package.
"""
