"""Token counts by source, language and tokenizer version, kept current by signed changes.

A batch of changes is summed to one small delta for each group and stored in the
batch's own folder.  Totals are the sum of all deltas, so no text is counted
again.  Committing a batch once more replaces its own delta and nothing else.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: How a text is split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What counts are grouped by, and the columns of a stored delta.
GROUP = ["source", "lang", "version"]
DELTA = "source string, lang string, version string, documents long, tokens long"


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(x): int(n) for x, n in pairs}, special_tokens={})


def count_tokens(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``tokens``, the length of each whole text in the vocabulary of a tiktoken rank file; 0 for null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            counts = pa.array([len(encode(t)) if t else 0 for t in batch.columns[-1].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], [*batch.schema.names[:-1], "tokens"])

    rest = docs.drop("tokens")
    return rest.select("*", docs[text].cast("string").alias("text to count")).mapInArrow(count, StructType([*rest.schema.fields, StructField("tokens", LongType())]))


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch of changes to the counts in ``store``.

    ``changes`` has source, lang, version, tokens and sign: 1 for a document that
    comes, -1 for one that goes.  A revised count is both, the old one going and
    the new one coming.  Null sources and languages are groups of their own; null
    tokens count as 0 and rows with a null sign for nothing.
    """
    sign = F.coalesce("sign", F.lit(0)).cast("long")
    deltas = changes.groupBy(*GROUP).agg(F.sum(sign).alias("documents"), F.sum(sign * F.coalesce("tokens", F.lit(0))).alias("tokens"))
    deltas.coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={quote(batch, safe='')}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, version, documents and tokens over all committed batches; groups without documents are left out."""
    deltas = spark.read.schema(DELTA).parquet(f"{store}/batch=*")
    return deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 OR tokens != 0")
