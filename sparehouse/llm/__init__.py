"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`, and follow these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Where order matters, documents are ordered by `doc_id` ascending, nulls last.
- Rows with the same `doc_id` and `text` get the same result. Rows that share only an id are separate documents.
- Other columns are never read unless an operator documents them. An added column overwrites any input column
  with the same name.
- An empty input produces an empty output.
"""
