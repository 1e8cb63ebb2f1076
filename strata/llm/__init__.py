"""Operators for preparing text corpora: language labels, near copies, tokens, URL lists,
quality, secrets, source mixing, shards, vector search and web-archive derivatives.

Each module holds one operator over DataFrames and the whole-table job that applies it to
the corpus tables. Common to all of them: an input column named like a result column is
replaced by the result, other extra columns pass through unread, a null text counts as
empty unless the operator says otherwise, and an empty table gives an empty result.
"""
