"""Operators that turn a text corpus into training data for a language model.

Nothing else in the library depends on this package. Unless documented otherwise, operators handle
input like ``corpus.get_document_texts``: null text is treated as empty, rows without an id are
dropped, rows are deduplicated by id, other columns are ignored, and empty input gives empty output.
Texts are never truncated.
"""
