"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames of texts: token files, document
fingerprints, archive conversion, sequence packing, language and toxicity
labels, language-model scores, token counts, near-duplicate groups and
benchmark decontamination.
"""
