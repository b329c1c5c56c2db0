"""Prepare text corpora for training language models: identify, filter, deduplicate, mix and tokenise documents.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, regardless of name. The ``keep_...`` and ``drop_...`` filters pass them through unchanged.
- Documents are ordered by ascending ID with nulls last, so "earlier" means a lower ID.
"""
