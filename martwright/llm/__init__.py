"""Text corpus preparation for language-model training: filtering, deduplication, redaction and tokenisation.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``; pages have ``page_id``, ``url`` and ``html``.
Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- Every row gets a result, so duplicate rows get identical results and empty input gives empty output.
- Added columns overwrite input columns of the same name. Other columns are passed through without being read.

Nothing else in the library imports this package.
"""
