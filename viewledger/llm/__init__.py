"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator normalizes it the same way
(:func:`viewledger.llm.corpus.select_clean_texts`): null text becomes an empty string, rows with a null id are
dropped, rows are deduplicated by id keeping the maximum text, and other columns are ignored regardless of name.
Texts are always processed in full, and an empty corpus produces an empty result.
"""
