"""Language identification by compression.

Each language is represented by a raw-content zstandard dictionary of its own
text.  A text belongs to the language whose dictionary makes it smallest.  Texts
are compressed in blocks, each against the fresh dictionary, so every part of a
long text counts alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.tables import materialize

#: Text that is learned from each language at most, in bytes, and the part taken from one document.
DICTIONARY_BYTES, PART_BYTES = 48_000, 1_500
#: Bytes of a compressed block; least saving over the second-best language, as a share of the best size.
BLOCK_BYTES, MARGIN = 4_096, 0.002
ADDED = StructType().add("lang_pred", "string").add("score", "double").add("reliable", "boolean").fields


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary of lower-cased text for each language, most frequent first, from a bounded sample of the labelled rows.

    The sample holds ``DICTIONARY_BYTES`` of each language, from its different
    texts in the order of a hash, so copies of a text count once.  Rows with a
    null language or without a letter are left out.  Every text to identify is
    later compressed once for each language.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    start = F.substring(F.col(text), 1, PART_BYTES)
    rows = known.select(F.col(lang).alias("lang"), start.alias("part"), F.xxhash64(text).alias("place"))
    # Texts are chosen by their hashes alone, for all languages at once; only the chosen ones are then fetched.
    texts = materialize(rows.groupBy("lang", "place").agg(F.count("*").alias("n")), "texts")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    first = texts.withColumn("turn", turn).where(F.col("turn") <= 2 * DICTIONARY_BYTES // PART_BYTES)
    chosen = materialize(first.select("lang", "place"), "texts")
    parts: dict[str, list[str]] = {r.lang: [] for r in texts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    for r in rows.join(chosen, ["lang", "place"]).groupBy("lang", "place").agg(F.min("part").alias("part")).orderBy("lang", "place").collect():
        parts[r.lang].append(r.part)
    return {name: "\n".join(found).lower().encode("utf-8", "replace")[:DICTIONARY_BYTES] for name, found in parts.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and reliable to ``docs``.

    lang_pred is the language whose dictionary compresses the lower-cased text
    best, the first of ``dictionaries`` on a tie, and ``und`` for a null text, one without a letter, or where there
    is no dictionary.  score is the share that the best language saves over the
    second best, scaled so that a tenth or more is 1.  reliable is false for
    ``und`` and where that share is under ``MARGIN``.
    """
    languages = [x for x in dictionaries if dictionaries[x]]

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [_compressor(dictionaries[x]) for x in languages]
        for batch in batches:
            preds, scores, sure = [], [], []
            for value in batch.columns[-1].to_pylist():
                best, score, clear = _closest(value, languages, made)
                preds.append(best)
                scores.append(score)
                sure.append(clear)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(preds, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())], [*batch.schema.names[:-1], "lang_pred", "score", "reliable"])

    rest = docs.drop("lang_pred", "score", "reliable")
    schema = StructType([*rest.schema.fields, *ADDED])
    return rest.select("*", docs[text].cast("string").alias("text to identify")).mapInArrow(sizes, schema)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Settings that look for matches of three bytes, since function words are short."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=3, min_match=3, target_length=16, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _closest(text: str | None, languages: list[str], made: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    if not text or not languages or not any(map(str.isalpha, text)):
        return "und", 0.0, False
    data = text.lower().encode("utf-8", "replace")
    totals = [0] * len(made)
    for i in range(0, len(data), BLOCK_BYTES):
        block = data[i : i + BLOCK_BYTES]
        for k, x in enumerate(made):
            totals[k] += len(x.compress(block))
    ranked = sorted(range(len(made)), key=totals.__getitem__)
    best, second = totals[ranked[0]], totals[ranked[min(1, len(ranked) - 1)]]
    saved = (second - best) / second if len(ranked) > 1 else 1.0
    return languages[ranked[0]], min(1.0, 10 * saved), saved >= MARGIN
