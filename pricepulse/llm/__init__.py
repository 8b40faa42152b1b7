"""Preparing language-model training data on Spark.

Each module holds one operator over DataFrames of documents, pages,
conversations or vectors; :mod:`pricepulse.llm.queries` runs them over a
folder of tables.  Spark partitions and shuffles all rows; numpy works on one
Arrow batch at a time inside the tasks, so memory stays bounded by a batch
and any lost task can be computed again.
"""
