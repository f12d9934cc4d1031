"""Text corpus preparation for language model training: filter, deduplicate, mix, encode and store.

Spark handles partitioning, shuffles and joins. Within each task, NumPy and Arrow process rows in
slices of bounded size. Nothing else in the library depends on this subpackage.
"""
