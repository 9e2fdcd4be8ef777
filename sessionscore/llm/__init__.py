"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read only
the columns they specify, so additional columns may have any name. Null text is treated as empty,
ids may be null or duplicated, and empty input produces an empty result.
"""
