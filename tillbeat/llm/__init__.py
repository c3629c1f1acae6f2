"""Prepare a text corpus for language-model training, from crawled pages to packed token sequences.

Nothing else in the library depends on this subpackage. Its operators read the columns ``doc_id`` and
``text``, or ``page_id``, ``url`` and ``html``, and follow these rules unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Ids may be null or duplicated. Every row is treated as a separate document and keeps its original id.
- Other columns never affect a result. Reports drop them and ``keep_*`` filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
