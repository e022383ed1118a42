"""Token counts of whole texts, for sizing batches and finding texts over a model's limit.

Texts stay in Arrow batches and only lengths come back. A batch is worked off in slices of
about the same number of bytes, so a run of long texts needs no more memory than short ones,
and texts are cut at white space, where no token can span (see ``wordpieces``).
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.ragged import slices_by_bytes
from orderlake.llm.wordpieces import word_encoder
from orderlake.sources.tables import read_table

SLICE_BYTES = 8 << 20
MODEL_LIMIT = 2048


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = MODEL_LIMIT,
                 slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents`` (doc_id, text).

    No begin, end or other special tokens are added; special strings inside a text count as the
    library reads them by default. A NULL text counts as empty: no bytes, no tokens. Repeated
    rows are counted each, other columns are ignored.
    """

    def count(batches):
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            lengths = [encoder.lengths(texts.slice(a, b - a)) for a, b in slices_by_bytes(texts, slice_bytes)]
            n_tokens = np.concatenate(lengths) if lengths else np.empty(0, np.int64)
            n_bytes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(n_tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_at(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the documents table under the lower-case word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, root, "documents"), path)
