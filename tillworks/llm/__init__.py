"""Text corpus preprocessing for language model training: deduplication, filtering, scanning and packing.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and processes each text in full.
The following rules apply to all operators; operator-specific behaviour is described in each docstring.

- Null text is treated as an empty string, and empty input produces empty output.
- Each row is evaluated on its own text. Rows with the same id and text count as one document and share its result.
- A null ``doc_id`` sorts last.
- Extra columns may have any name. When passed through, they are overwritten by output columns of the same name.

Nothing else in the library imports this package.
"""
