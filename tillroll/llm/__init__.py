"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``, and follows these rules:

* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* Each row is a separate document, even if its id is null or its id and text are duplicated.
* Other columns are ignored, whatever their names. Filters and rewrites pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
