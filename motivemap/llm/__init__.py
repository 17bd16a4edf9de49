"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The
jobs in ``queries`` apply them to a directory of tables. The rest of the package does not depend on
this subpackage.
"""
