"""Operators that prepare a text corpus for training language models.

`quality`, `language`, `suffix_tree`   score documents
`jaccard`, `embeddings`                cluster near-duplicates using exact similarity
`decontamination`, `pii`               detect benchmark contamination, redact PII
`mixing`, `sharding`                   weight sources, assign shards
`warc`, `capture_index`                write, read and index web archives

Each operator accepts user-supplied DataFrames. `queries` and `stages` apply them to a data folder.
Nothing outside this package depends on it.
"""
