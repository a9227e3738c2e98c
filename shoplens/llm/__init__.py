"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (`doc_id`, `text`, `lang`,
`source`, `n_chars`) or of embeddings, and the job that applies it to a whole table.
"""
