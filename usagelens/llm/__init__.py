"""Preparing text corpora for language-model training.

Each module holds one operator.  An operator takes DataFrames and column names
and returns a DataFrame; a ``*_job(spark, folder)`` function beside it applies
the operator to a tables folder and adds digest columns, so that two runs (or
two implementations) can be compared without moving texts around.

``decontaminate``  benchmark passages inside documents, by winnowing
``simhash``        near-duplicate groups within a few fingerprint bits
``language``       language identification with n-gram filters
``passages``       removal of long passages repeated across documents
``secrets``        credentials by pattern, random strings by a test battery
``chat``           mixed conversation layouts to one chat format with a loss mask
``mixture``        drawing sources into shards by target weights
``warc``           WARC archives with a two-level capture index
``exact``          exact duplicates through radix tries
``periods``        word runs that repeat with a fixed period
``collocations``   phrases whose words belong together
``quality``        text quality scores learned from labels
``licenses``       licence notices through a positional rare-word index
"""
