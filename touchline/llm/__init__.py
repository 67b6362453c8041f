"""Operators that turn raw text corpora into training data for language models.

| Module            | Purpose                                                            |
|-------------------|--------------------------------------------------------------------|
| `quality_rules`   | Learns interpretable rules that filter out low-quality text        |
| `language_id`     | Detects each text's language, with a calibrated confidence         |
| `toxicity`        | Scores text toxicity with a factorization machine                  |
| `simhash`         | Clusters near-duplicate texts                                      |
| `suffix_dedup`    | Finds and removes long duplicate substrings                        |
| `embedding_dedup` | Clusters embeddings with high cosine similarity                    |
| `mixing`          | Interleaves sources according to target weights                    |
| `packing`         | Packs tokenized documents into sequences with little padding       |
| `chat`            | Rebuilds conversations from event logs and renders them with masks |
| `warc`            | Writes and reads deduplicated web archives                         |

`queries` runs each operator on a directory of tables. Nothing else in the library depends on this package.
"""
