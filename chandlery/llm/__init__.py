"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns; some also read `lang` or
`source`. No other columns are read, so additional columns may have any name. Each operator returns
either a new table keyed by `doc_id` or a DataFrame with the input's columns.
"""
