"""Operations that prepare text corpora for training language models.

Each module holds one operator over a table of documents, and ``jobs`` applies
them to the stored tables.  Nothing outside this subpackage depends on it.
"""
