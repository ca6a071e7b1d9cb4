"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Documents have ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``.
- Null text is treated as empty, and a null id is treated as a valid id.
- An operator that adds columns returns every input row once, including duplicates. It overwrites
  input columns with the same names as its outputs and leaves the rest unchanged.
- An empty input produces an empty result with the usual schema.
"""
