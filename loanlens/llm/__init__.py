"""Operators that turn a raw document table into a training corpus.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and, where it
needs them, ``source`` or ``lang``) and returns a DataFrame; the ``*_job``
functions apply them to the tables of a data folder.
"""
