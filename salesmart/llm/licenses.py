"""License scan by diagonal voting, with DataFrame operations only.

Every run of ``GRAM`` words of a text is joined with the places at which it
stands in a template.  A copy's hits share the same distance between text and
template place, its diagonal; a word more or less moves the rest of a copy to a
neighbouring diagonal.  Hits are gathered by diagonal and joined with those of
the next few.  Such a span counts as a notice when enough different places of
its template were hit, in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

GRAM = 2
#: Phrases that are found only whole, word by word, with their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Notices that are found in altered copies too.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it", "gpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)
#: Share of a notice's word runs that a copy holds, and words by which each missing run may move the rest.
SHARE, DRIFT = 0.75, 2
#: Everything in ASCII but digits and lower-case letters stands between words.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def template_places(spark: SparkSession) -> DataFrame:
    """One row for each place in a template: its two words, place, number of places, label and whether it is a phrase."""
    rows = []
    for number, (text, label) in enumerate(PHRASES + NOTICES):
        words = text.split()
        rows += [(number, i, len(words) - 1, words[i], words[i + 1], label, number < len(PHRASES)) for i in range(len(words) - 1)]
    return spark.createDataFrame(rows, "template int, place int, places int, first string, second string, label string, phrase boolean")


def places_in_order(span: Column, places: Column) -> Column:
    """Most template places that a span's text has in the template's order.

    ``span`` is an array of (diagonal, hit), where bit p of ``hit`` stands for
    place p.  Going through the hits by their word in the text, the array built
    holds at n the lowest place that can end n + 1 places in order.
    """
    there = lambda x: F.filter(F.sequence(F.lit(0), places - 1), lambda p: F.getbit(x["hit"], p) == 1)
    # Of places hit by the same word the last comes first, so only one of them counts.
    hits = F.array_sort(F.flatten(F.transform(span, lambda x: F.transform(there(x), lambda p: F.struct((x["diagonal"] + p).alias("at"), (-p).alias("back"))))))

    def add(ends: Column, hit: Column) -> Column:
        place = -hit["back"]
        return F.concat(F.filter(ends, lambda e: e < place), F.array(place), F.slice(F.filter(ends, lambda e: e >= place), 2, 64))

    return F.size(F.aggregate(hits, F.expr("CAST(array() AS array<int>)"), add))


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id and what its text says about licenses.

    n_words counts words (runs of digits, letters and non-ASCII characters),
    n_base all places of ``PHRASES``, first_word and last_word their smallest and
    largest start, else null.  base_labels holds the labels of these phrases and
    labels those of notices too, each distinct, sorted and comma-joined, or
    empty.  score is the largest share of a template found, 0 without any span.
    A null text counts as empty.  Repeated rows each get the same result.
    """
    pieces = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = pieces.select("id", F.xxhash64("text").alias("version"), F.split(lower_ascii(F.col("text")), BREAK).alias("words"))
    # Text that begins or ends between words leaves an empty piece there.
    blank = F.when(F.element_at("words", 1) == "", 1).otherwise(0)
    tail = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    counted = pieces.select("id", "version", (F.size("words") - blank - tail).cast("long").alias("n_words"))

    grams = pieces.select("id", "version", blank.alias("blank"), F.posexplode(F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("next"))).alias("at", "gram"))
    grams = grams.select("id", "version", (F.col("at") - F.col("blank")).alias("at"), F.col("gram.words").alias("first"), F.col("gram.next").alias("second"))
    hits = grams.join(F.broadcast(template_places(docs.sparkSession)), ["first", "second"]).select(
        "id", "version", "template", "places", "label", "phrase", "place", (F.col("at") - F.col("place")).cast("long").alias("diagonal")
    )
    whose = ["id", "version", "template", "places", "label", "phrase"]
    # A template has fewer than 64 places, so one number holds those hit.
    lines = hits.groupBy(*whose, "diagonal").agg(F.bit_or(F.call_function("shiftleft", F.expr("1L"), F.col("place"))).alias("hit"))
    phrases = lines.where("phrase AND bit_count(hit) = places").select(*whose, "diagonal", F.col("places").alias("votes"))

    # Each span begins at one diagonal and holds those after it that the same copy can reach.
    longest = max(len(text.split()) for text, _ in NOTICES) - 1
    following = W.partitionBy(*whose).orderBy("diagonal").rangeBetween(0, DRIFT * max(1, int(longest * (1 - SHARE))))
    spans = lines.where("NOT phrase").withColumns({"together": F.bit_or("hit").over(following), "span": F.collect_list(F.struct("diagonal", "hit")).over(following)})
    spans = spans.where(F.bit_count("together") >= SHARE * F.col("places"))
    reach = F.lit(DRIFT) * F.greatest(F.lit(1), F.floor(F.col("places") * (1 - SHARE)))
    span = F.filter("span", lambda x: x["diagonal"] - F.col("diagonal") <= reach)
    spans = spans.select(*whose, "diagonal", places_in_order(span, F.col("places")).alias("votes")).where(F.col("votes") >= SHARE * F.col("places"))
    found = phrases.unionByName(spans)

    base = F.when(F.col("phrase"), F.col("diagonal"))
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    summed = found.groupBy(F.col("id").alias("found"), F.col("version").alias("of")).agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max(F.col("votes") / F.col("places")).alias("score"),
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(summed, F.expr("id <=> found AND version = of"), "left").drop("found", "of", "version").fillna(none).withColumnRenamed("id", id)
