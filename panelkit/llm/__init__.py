"""Operators that prepare a text corpus for training language models.

``exact_dedup``      exact deduplication by assigning ids to blocks and then to pairs of ids
``minhash_dedup``    near-duplicate detection using bottom-k sketches of word shingles
``line_dedup``       duplicate and near-duplicate line detection using an exact set-similarity join
``embedding_dedup``  vector deduplication using learned binary codes, evaluated by ``embedding_recall``
``quality``          quality scoring using boosted trees over document statistics
``toxicity``         toxicity scoring trained with weak supervision
``language_model``   log probabilities under a hashed maximum-entropy model
``mixing``           document sampling to match target source weights
``bpe``              byte-pair encoding using a memory-mapped transducer, and decoding
``warc``             web archives, which ``capture_index`` sorts into capture histories
``model_files``      saving and loading the classifiers and the language model
``queries``          jobs that apply each operator to a directory of tables

All operators follow these conventions:

* Each input row is a separate document and produces one output row, even if its id is null or
  duplicated. When ordering by id, nulls sort last and ties are broken by content.
* Null text is treated as empty, and text is never truncated.
* Operators read only the specified columns, so other columns may have any name.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written to ``spark.checkpoint.dir`` to tolerate executor loss at any time.
"""
