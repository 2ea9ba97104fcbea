"""Prepare text corpora for training language models: filter, deduplicate, redact, tokenize, pack and shard.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

* Texts are never truncated, and a null text is treated as an empty string.
* A *word* is a sequence of characters other than ASCII whitespace.
* Input column names are passed as arguments. An operator that adds columns preserves existing ones,
  except that an added column overwrites one of the same name.
* An empty input DataFrame produces an empty result with the usual schema.
"""
