"""Operations that prepare text corpora for training language models.

Deduplication, filtering, extraction, tokenization, packing, archives and
nearest-neighbour search, each as a function from DataFrames to DataFrames.
"""
