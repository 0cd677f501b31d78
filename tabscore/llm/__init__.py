"""Corpus preparation for language model training, including filtering, mixing, tokenisation and search.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Reporting operators return only ``doc_id`` and
their own output columns; operators that filter or rewrite documents preserve the input columns. In both cases,
extra input columns can have any name. The rest of the library does not depend on this package.
"""
