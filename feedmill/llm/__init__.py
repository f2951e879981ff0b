"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and sharding.

Operators read the ``doc_id`` (integer) and ``text`` columns of their input. Those that train on language labels
also read ``lang``. Unless an operator documents otherwise:

* A *report* has one row per input row, including duplicates, with ``doc_id`` and the operator's output columns.
* A *filter* (``keep_...``, ``drop_...``) returns a subset of the input rows unchanged, with all of their columns.
* Extra columns may have any name and contain nulls. They never affect the result.
* Null text is treated as an empty string, text is never truncated, and empty input produces an empty result.

Nothing else in the library depends on this package.
"""
