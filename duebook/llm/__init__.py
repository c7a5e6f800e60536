"""Text corpus preparation for language models: filtering, deduplication, mixing, packing and storage.

Nothing else in duebook depends on this package.
"""
