"""The operators applied to a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels``, and works on the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, fingerprints, hard_negatives, jaccard, language, language_model, licenses, mixing, prefix_trie, quality, token_counts, toxicity, warc
from salesmart.sources.tables import materialize, work_root

#: A word for sizes: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Compressed bytes of an archive that one task reads.
READ_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(id.cast("string")), F.lit(parts))


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1 and 2 in turn for the sources by name, null last."""
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (number - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", size_in_words(F.col("text")).alias("size")), "sizes")
    taken = mixing.take_mix(sized, mixing.plan_mix(sized, cycled_weights(sized)))
    return taken.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, folder, "labels"))).drop("text")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs.join(labels.select("doc_id", F.col("toxic").alias("grade")), "doc_id").select("text", "grade"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a benchmark item in a document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.add_leaks(docs, read(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return jaccard.jaccard_groups(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"))
    learned = language.learn_dictionaries(docs.where("NOT held_out"))
    return language.identify_language(docs.drop("lang"), learned).select("doc_id", "held_out", "lang_pred", "score", "reliable")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell an edited copy of each document from the document after it.

    The edited copy ends in the beginning of the next document instead of its
    own last quarter.  match is the first document of its
    group of near copies, null for that one itself.
    A document without an id has no next one: it gets n_chars and fingerprint,
    and null in all other columns.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text").cast("long").alias("n_chars")
    # Whole texts travel to their neighbours, so each is packed before.
    rows = with_next(fingerprints.pack_texts(docs.select("*", size)), "doc_id", ["packed", "fingerprint"], ids=docs)
    rows = rows.select("doc_id", "n_chars", "fingerprint", F.col("next.fingerprint").alias("next"), "packed", F.col("next.packed").alias("next_packed"))
    rows = materialize(fingerprints.edit_packed(rows), "fingerprints")
    near = lambda other: fingerprints.column_likeness(F.col("fingerprint"), F.col(other))
    matches = fingerprints.match_bands(rows).withColumnRenamed("likeness", "match_likeness")
    rows = rows.withColumns({"near_edited": near("edited_fingerprint"), "near_next": near("next")})
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "match", "match_likeness"]
    found = rows.join(matches, "doc_id", "left").select(columns)
    unnumbered = fingerprints.add_fingerprints(docs.where("doc_id IS NULL").select("*", size)).select("doc_id", "n_chars", "fingerprint")
    return found.unionByName(unnumbered, allowMissingColumns=True)


def with_next(rows: DataFrame, id: str, columns: list[str], width: int = 1000, ids: DataFrame | None = None) -> DataFrame:
    """Add ``next``, the given columns of the row with the next higher whole-number id; the last row's next is the first.

    Rows are ordered within ranges of ``width`` ids, and each range also gets
    the first row of the one after it, so only the ranges are ordered as a whole.
    ``ids`` may give the same ids without the work that made ``rows``.
    """
    own = F.floor(F.col(id) / width).cast("long")
    heads = (rows if ids is None else ids).select(F.col(id).alias("head"), own.alias("range")).groupBy("range").agg(F.min("head").alias("head"))
    order = W.orderBy("range")
    whole = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = F.coalesce(F.lag("range").over(order), F.last("range").over(whole))
    heads = materialize(heads.select("head", before.alias("before")), "ranges")
    spread = rows.join(heads, rows[id] == heads["head"], "left")
    places = F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")), F.struct(F.col("before").alias("range"), F.lit(1).alias("guest")))
    spread = spread.select(*rows.columns, F.inline(places)).where("range IS NOT NULL")
    following = F.lead(F.struct(*columns)).over(W.partitionBy("range").orderBy("guest", id))
    return spread.withColumn("next", following).where("guest = 0").drop("range", "guest")


def warc_round_trip(spark: SparkSession, folder: str, least: int = 1000) -> DataFrame:
    """Archive every page, payloads of ``least`` bytes or more only once, and list the records read back.

    Size and digest are taken again from each payload in the archive; a revisit
    has those of the response that it refers to.
    """
    pages = read(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumns({"digest": F.sha1(F.encode("payload", "UTF-8")), "payload_bytes": F.octet_length("payload").cast("long")})
    large = pages.where(F.col("payload_bytes") >= least)
    copies = large.groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").select("digest", "response")
    copies = materialize(copies, "warc")
    records = pages.join(copies, "digest", "left").withColumn("refers_to", F.expr("IF(id < response, response, NULL)"))
    root = work_root(spark, "warc")
    index = materialize(warc.write_bundles(records, f"{root}/bundles"), "warc")
    frames = materialize(warc.bundle_frames(index.select("bundle").distinct()), "warc")
    size = frames.agg(F.coalesce(F.sum("frame_bytes"), F.lit(0))).first()[0]
    # The list of frames is short, so Spark would read the whole archive in one task without a number.
    found = warc.read_frames(frames.repartition(1 + size // READ_BYTES, "bundle", "frame_offset"))
    own = F.col("payload").isNotNull()
    return found.select(
        F.col("id").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def token_rollup(spark: SparkSession, folder: str, tokenizers: str | None = None, version: str = "byte_bpe_50k") -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Documents first enter with an estimate of a token for every four bytes, which
    the exact counts then revise.  ``tokenizers`` is the folder of the rank
    files, by default that in TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = read(spark, folder, "documents").select("source", "lang", "text", F.lit(version).alias("version"))
    estimate = F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0)).alias("estimate")
    counted = materialize(token_counts.count_tokens(docs, ranks).select(*token_counts.GROUP, "tokens", estimate), "tokens")
    estimates = counted.select(*token_counts.GROUP, F.col("estimate").alias("tokens"))
    store = work_root(spark, "token-counts")
    token_counts.commit_batch(estimates.withColumn("sign", F.lit(1)), store, "estimates")
    revised = estimates.withColumn("sign", F.lit(-1)).union(counted.drop("estimate").withColumn("sign", F.lit(1)))
    token_counts.commit_batch(revised, store, "exact counts")
    return token_counts.token_totals(spark, store)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of every document, learned from six sevenths of them."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    docs = read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = language_model.score_documents(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, once those of a group of twenty ids share up to three first turns."""
    lists = materialize(prefix_trie.turn_lists(read(spark, folder, "conversations")), "turns")
    return prefix_trie.prefix_trie(share_openings(lists))


def share_openings(lists: DataFrame, group: int = 20, most: int = 3) -> DataFrame:
    """Give each conversation the first turns of its group's first one, in place of as many of its own.

    The number of turns, 0 to ``most``, follows from the CRC-32 of its id.  A
    group without its first conversation, or with a shorter one, has fewer to give.
    """
    id, shared = F.col("conv_id"), id_remainder(F.col("conv_id"), most + 1).cast("int")
    openings = lists.where(id % group == 0).select(id.alias("group"), F.slice("turns", 1, most).alias("opening"))
    own = F.slice("turns", shared + 1, F.size("turns"))
    turns = F.concat(F.coalesce(F.slice("opening", F.lit(1), shared), F.slice("turns", 1, 0)), own)
    return lists.withColumn("group", id - id % group).join(openings, "group", "left").select("conv_id", turns.alias("turns"))


def label_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector first moves to the next of ten labels."""
    id, label = F.col("vec_id"), F.col("label")
    rows = read(spark, folder, "embeddings").select(
        id.alias("id"),
        F.when(id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        F.col("embedding").alias("vector"),
        (id % 50 == 0).alias("anchor"),
    )
    return hard_negatives.mine_hard_negatives(rows)


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labelled = docs.where("NOT held_out").join(read(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    scores = quality.score_quality(docs, quality.fit_quality(labelled)).drop("text")
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))
