"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``):
language identification, near-duplicate joins, substring de-duplication, fingerprints, personal data,
language-model scoring, source mixing, packing and token files; ``neighbours`` searches embeddings.
"""
