"""Prepare text corpora for training language models: filter, deduplicate, tokenise and pack.

All operators take a DataFrame of documents with `doc_id` and `text` columns and follow these
conventions:

- A document is identified by the composite key (`doc_id`, `text`). The id may be null or
  duplicated. Rows with the same key are treated as one document and get the same result.
- "Earliest" means the smallest id, nulls first. Ties are broken by a hash of the text.
- Texts are never truncated. Empty input produces an empty result.
- Operators that return input rows preserve all other columns, whatever their names, but overwrite
  any that collide with an output column. Operators that return reports ignore other columns.
"""

from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
