"""Preparation of text corpora for language-model training.

Each module holds one operator from DataFrames to DataFrames: benchmark
decontamination, a near-duplicate join, corpus likelihood rules, passage
deduplication, toxicity and quality classifiers, dataset sharding, secret scans,
token counts, byte-pair encoding, filter audits, embedding whitening and sequence
packing. `brigade.llm.queries` applies them to a folder with the tables `documents`, `benchmark`, `labels` and `embeddings`.
"""
