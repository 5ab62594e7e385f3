"""Text corpus preparation for language-model training: extraction, filtering, deduplication, search and tokenisation.

Operators take DataFrames and read only their documented columns, usually `doc_id` and `text`. The rest of the library
does not depend on this subpackage.
"""
