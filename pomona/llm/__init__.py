"""Operators that prepare text corpora for training language models.

Each module holds one operator, a DataFrame -> DataFrame function with its own parameters;
:mod:`pomona.llm.jobs` applies them to a store's tables. Word-level work runs on Arrow batches
with numpy (:mod:`pomona.llm.words`), grouping, joins and shuffles are Spark's.
"""
