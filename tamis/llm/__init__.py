"""Text corpus preprocessing for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others,
regardless of name. ``queries`` applies each operator to a folder of raw tables. Nothing else in
the library depends on this package.
"""
