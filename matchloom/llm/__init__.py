"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and archiving.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. They read only their required columns, so
other columns may have any name. Nothing else in the library depends on this package.
"""
