"""Preparation of text collections as training data for language models.

Each module holds one operator on a table of documents or web pages:
``secrets``, ``warc``, ``token_counts``, ``language_id``, ``line_dedup``,
``licenses``, ``quality_rules``, ``source_mix``, ``near_duplicates``,
``decontamination``, ``token_alignment``, ``lexical_search`` and
``bpe_stream``.  ``jobs`` applies them to a folder of tables.
"""
