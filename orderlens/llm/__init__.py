"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operator that takes and returns DataFrames:

* ``packing``    order-preserving packing of documents into training sequences
* ``sharding``   contiguous shards of near-equal size
* ``vectors``    near-duplicate embeddings by cosine similarity
* ``licenses``   licence notices in text
* ``winnowing``  positional document fingerprints
* ``toxicity``   toxic-text scores learned from labels
* ``simhash``    near-duplicate documents by fingerprint distance
* ``bpe``        byte-pair encoding and decoding
* ``quality``    quality grades learned from ratings
* ``langid``     language of a text
* ``filter_audit``  what text filters remove, under every order of applying them
* ``warc``       web pages in compressed archives
* ``vector_codes``  short codes for vectors, and their errors

``jobs`` runs them over the tables of a folder.
"""
