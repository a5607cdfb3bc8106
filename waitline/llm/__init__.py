"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have ``doc_id`` (bigint) and ``text`` columns. Each
operator reads only the columns listed in its docstring, so other columns can have any name.
Nothing else in the library depends on this package.

- Web page processing: ``html_templates``, ``warc``, ``warc_derivatives``.
- Filtering: ``quality``, ``secret_scan``, ``decontamination``.
- Deduplication: ``line_dedup``, ``near_dedup``, ``substring_dedup``.
- Tokenization: ``bpe``, ``token_files``.
- ``queries`` runs each operator on a data directory.
"""
