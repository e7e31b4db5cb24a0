"""Token counts without building the tokens of common words.

Which vocabulary strings come back from the tokenizer as exactly one token is settled once, by
encoding the vocabulary itself. A piece of text that is one of those strings counts as one token
straight away; only other pieces go through the merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.unit_encoding import UnitEncoder, worker_encoder


def whole_tokens(tokenizer) -> frozenset[str]:
    """Vocabulary strings that, as a text of their own, encode to one token."""
    ids = list(tokenizer.get_vocab().values())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, i, e in zip(texts, ids, encoded) if e.ids == [i])


def _counter(path: str) -> UnitEncoder:
    def count(piece: str, letters: str) -> int:
        return 1 if piece in singles else len(merge(letters))

    encoder = UnitEncoder(path, count, len, sum)
    merge, singles = encoder.tokenizer.model.tokenize, whole_tokens(encoder.tokenizer)
    return encoder


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                      into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null and empty texts have none.

    The count is the length of what the ``tokenizers`` library returns without added special
    tokens. Strings of special tokens inside a text count as those tokens, as they do there.
    """
    path = os.path.abspath(tokenizer_file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder("counts", path, lambda: _counter(path))
        for texts in batches:
            yield pd.Series(encoder.encode(texts), dtype="int64")

    return docs.withColumn(into, tokens(F.col(text)))


def token_budget(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per document: ``doc_id``, bytes, tokens, and whether it exceeds ``limit`` tokens."""
    counted = with_token_counts(docs.select("doc_id", "text"), tokenizer_file)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
