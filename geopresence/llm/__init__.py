"""Jobs that prepare text corpora and vector sets for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or vectors, and the query that applies it to
a whole folder of tables.  Nothing else in the library imports this package.
"""
