"""Operators that turn a document corpus into training data for language models.

They read the columns ``doc_id``, ``text`` and ``source``. Unless documented otherwise:

- each input row is a separate document, even if it is a duplicate or its id is null or not unique;
- null text is treated as empty, and texts of any length are processed without truncation;
- words are delimited by ASCII whitespace (the space and U+0009 to U+000D);
- added columns overwrite input columns of the same name, and all other columns are preserved.

Nothing else in the library depends on this package.
"""
