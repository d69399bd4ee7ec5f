"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- A document is a row with `doc_id` and `text`. Ids may be duplicated or null: a document is
  identified by its id together with its content, and duplicate rows get identical results.
- An operator that annotates rows returns every input row and column. A result column replaces an
  input column of the same name; all other columns pass through, regardless of name.
- Intermediate tables are written to the folder in `spark.checkpoint.dir`, and all randomness is
  hash-based, so a task retried after executor loss produces the same rows.
"""
