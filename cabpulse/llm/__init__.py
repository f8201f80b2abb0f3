"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and chat formats.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, a null ``doc_id`` is preserved, duplicate rows produce duplicate results, empty input
produces empty output, and other columns are ignored regardless of name. ``jobs`` runs the operators on a data folder.
"""
