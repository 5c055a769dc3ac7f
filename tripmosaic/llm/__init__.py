"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

This subpackage depends on shared helpers from the rest of the library, which never imports it.
"""
