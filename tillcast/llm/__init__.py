"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

The operators take DataFrames with `doc_id` and `text` (or `vec_id`, `embedding` and `label`). Those that
annotate rows overwrite columns with the same names as their outputs and preserve all other columns.
"""
