"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operation on DataFrames: token counts, mixing, toxicity,
tool-call linking, near-duplicate joins, benchmark decontamination, WARC
archives, fingerprints, language-model scores, repeated-passage removal,
quality scores, ranked search and trees of shared conversation openings.
"""
