"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:
secret scans, near-duplicate classes, exact top-k search, license scans,
benchmark decontamination, sequence packing, sharding, WARC archives with a
capture index, language identification, quality ranking, and audits of sources and
filters. ``queries`` applies
them to a folder of tables with production settings.
"""
