"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents: quality rules,
licence scans, secret scans, toxicity, language identification, packing, source
mixing, repeated passages, order-sensitive fingerprints, near-duplicate removal,
resampling towards a target and whitening of embeddings.  ``mercato.llm.jobs`` runs them with production parameters on the
``documents`` and related tables of a folder.
"""
