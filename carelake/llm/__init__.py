"""Preparation of text corpora for language-model training.

Filters, near-duplicate search, language identification, scoring, mixing and
packing over tables of documents, pages and embeddings. Each module holds one
operator with a general interface and the job that applies it to a table.
"""
