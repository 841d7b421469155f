"""Text corpus preparation for language model training.

Filtering
    `quality_classifier`  byte-level convolutional network trained on labelled documents
    `quality_rules`       heuristic metrics with thresholds that bound the false rejection rate
    `language_id`         language identification with per-document proportions
Deduplication
    `simhash`             near-duplicate clustering
    `substring_dedup`     deduplication of long substrings found in an earlier document
Redaction
    `personal_data`       PII detection (addresses and numbers) by pattern and context
    `secret_scan`         credential detection by pattern and entropy
Assembly
    `mixing`              source interleaving by target weight
    `packing`             packing of token ids into fixed-length sequences
Search
    `neighbours`          approximate nearest neighbour search over embeddings

Operators take a DataFrame with `doc_id` (bigint) and `text`. They read only the columns they
specify, so extra columns never cause name collisions. Where an operator has a `keep` argument,
those columns are passed through to the result unless an output column replaces them.

`queries` runs each operator on a directory of tables, and `corpus_pipeline.py` chains five of them.
"""
