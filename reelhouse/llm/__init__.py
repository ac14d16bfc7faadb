"""Preparation of text corpora for training: fingerprints, duplicate removal,
decontamination, HTML extraction, tokenization, language and personal data.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to the tables of a data folder.
"""
