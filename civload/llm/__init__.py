"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of texts, pages or ids, and a function of
(spark, folder of tables) that applies it to a whole stored table:

    sharding          Reproducible shuffle into equal shards, with computable positions.
    tokens            Byte-level BPE encoding and decoding.
    pseudonyms        Format-preserving pseudonyms for personal numbers, dates and addresses.
    language          Language identification with a small byte network.
    warc              WARC archives as a Spark data source, with deduplicated payloads.
    fingerprints      Document fingerprints from locally consistent parsing.
    shingle_join      Near-duplicate documents by the Jaccard similarity of their word n-grams.
    decontamination   Passages of test items inside training documents.
    repeated_bytes    Repeated byte strings, found with suffix arrays.
    repeated_passages Repeated word passages, found with a compressed index.
    resampling        Documents drawn by their likeness to a target set.
    simhash           Near-duplicate documents by SimHash fingerprints.
    clustering        Exact k-means over vectors.
"""
