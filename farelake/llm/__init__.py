"""Operators that turn a raw text corpus into training data for language models.

| Module | What it does |
| --- | --- |
| `warc` | Reads and writes web archives, tolerating corrupt input |
| `toxicity` | Scores texts with calibrated gradient-boosted trees |
| `language_model` | Scores texts with n-gram counts stored in a Bloom filter |
| `simhash` | Clusters near-duplicates by SimHash fingerprint |
| `grid_join` | Clusters near-duplicates by embedding |
| `suffix_trees`, `sparse_suffixes` | Find duplicate passages, which `repeats` removes |
| `decontamination` | Detects passages that overlap with benchmark items |
| `mixing` | Samples documents to match target domain weights |
| `packing` | Packs token ids into fixed-length training sequences |

The operators take DataFrames. Documents require `doc_id` (an integer) and `text`; other columns are
ignored regardless of name, and document filters pass them through unchanged. `queries` applies each
operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
