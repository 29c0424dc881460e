"""Preparing text corpora for language-model training.

Operators on tables of documents: fingerprints, toxicity scores, secret scans, token
files, subword encoding, benchmark decontamination, URL filters, line deduplication,
language identification and near-duplicate detection. Every operator takes and returns
DataFrames and reads whole texts.
"""
