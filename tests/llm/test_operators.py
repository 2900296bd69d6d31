"""Text operators against plain Python on small rows, odd ones included."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, fingerprints, jaccard, language, language_model, licenses, mixing, queries, recurrent, token_counts, toxicity, warc
from salesmart.llm.components import components
from salesmart.sources.tables import materialize, work_root

DOCS = "doc_id long, text string, source string, key string, n int"
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old oak tree near a quiet river bank at dawn"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, rows):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(*r, "x", 1) if len(r) == 3 else (*r, None, "x", 1) for r in rows], DOCS)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "Word"), (5, "ÉCOLE été   école"), (6, "a " * 30_000), (7, PROSE), (7, PROSE)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 7), (7, 9), (20, 20), (10, 12), (11, 10), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(3, 2), (4, 2), (5, 2), (8, 7), (9, 7), (11, 10), (12, 10)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_jaccard_groups_match_brute_force(spark):
    random = np.random.default_rng(5)
    base = [[f"w{random.integers(400)}" for _ in range(60)] for _ in range(6)]
    rows = list(ODD)
    for i in range(120):
        text = list(base[i % 6])
        for _ in range(random.integers(0, 4)):
            text[random.integers(len(text))] = f"new{i}"
        rows.append((100 + i, " ".join(text)))
    # Many texts that share a long passage but are not alike.
    rows += [(300 + i, " ".join(base[0][:40] + [f"own{i}.{n}" for n in range(30)])) for i in range(80)]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = jaccard.jaccard_groups(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), root(i)) for i in sets}
    assert len({root(i) for i in sets}) < len(sets) - 20
    assert jaccard.jaccard_groups(frame(spark, [])).count() == 0
    assert [tuple(r) for r in jaccard.jaccard_groups(frame(spark, [(None, PROSE)])).collect()] == [(None, len(words(PROSE)) - 4, None)]


def test_licenses_match_word_search(spark):
    rows = ODD + [(10, "Under the MIT-License; mit license"), (11, "Licensed under the Apache License, Version 2.0."), (12, "GNU General Public\nLicense general public"), (13, "éMIT license")]
    found = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert (found[10].n_base, found[10].first_word, found[10].last_word, found[10].base_labels) == (2, 2, 4, "mit")
    assert found[11].base_labels == "apache" and found[11].score == 1.0 and found[11].n_words == 8
    assert (found[12].n_base, found[12].labels) == (1, "gpl")
    assert found[13].n_base == 0 and found[13].first_word is None and found[13].labels == ""
    assert found[1].n_words == found[2].n_words == found[3].n_words == 0 and found[6].n_words == 30_000
    # A notice with one more word moves to a neighbouring diagonal.
    altered = frame(spark, [(1, "This work is now licensed under the GNU General Public License, version 3")])
    assert licenses.scan_licenses(altered).first().labels == "gpl"
    assert licenses.scan_licenses(frame(spark, ODD)).count() == len(ODD)
    assert licenses.scan_licenses(frame(spark, [])).count() == 0


def test_notices_need_their_words_in_order(spark):
    rows = [
        (1, "4.0 4.0 4.0 4.0 4.0"),
        (2, "2.0 " * 6),
        (3, "4 0 nc 4 by nc cc by under cc licensed under"),
        (4, "licensed under really cc by nc 4 0"),
        (5, "permission is hereby x granted free of charge y y to any person obtaining a z copy of this software"),
        (6, "version 2.0 2.0 2.0 licensed under the Apache License, version 2.0 2.0"),
    ]
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert found[1] == found[2] == found[3] == ("", 0.0)
    assert found[4] == ("cc-by-nc", pytest.approx(5 / 6))
    assert found[5] == ("mit", pytest.approx(12 / 15))
    assert found[6] == ("apache", 1.0)


def test_fingerprints_follow_edits(spark):
    random = np.random.default_rng(3)
    text = " ".join(f"w{random.integers(10**6)}" for _ in range(400))
    own, other, again, empty, none = fingerprints.fingerprints([text, text[::-1], text, "", None])
    assert own == again and empty == none == ""
    assert fingerprints.likeness(own, other) < 0.2
    assert fingerprints.likeness(empty, none) == 1 and fingerprints.likeness(own, empty) == 0
    edits = [text[:i] + "xyz" + text[i + 3 : i + 400] + text[i + 401 :] for i in range(100, 1900, 60)]
    assert np.mean([fingerprints.likeness(own, x) for x in fingerprints.fingerprints(edits)]) > 0.8
    docs = frame(spark, ODD + [(20, text), (21, text[:-5]), (22, text)])
    matches = fingerprints.match_bands(materialize(fingerprints.add_fingerprints(docs)))
    assert {(r.doc_id, r.match) for r in matches.collect()} == {(21, 20), (22, 20)}


def test_no_near_fingerprint_is_missed(spark):
    random = np.random.default_rng(8)
    prints = random.integers(0, 256, (12, 64))
    for own in prints[:6].copy():  # copies with up to 20 changed places, also spread over all of them
        for n in (1, 7, 15, 16, 17, 20):
            changed = own.copy()
            changed[random.permutation(64)[:n] if n != 16 else np.arange(0, 64, 4)] ^= random.integers(1, 256, n)
            prints = np.vstack((prints, changed, changed))
    rows = [(i, bytes(p.tolist()).hex()) for i, p in enumerate(prints[random.permutation(len(prints))])]
    found = fingerprints.match_bands(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    group = {i: i for i, _ in rows}
    for _ in rows:  # every row takes the smallest group among the rows near it, until nothing changes
        group = {i: min(group[k] for k, other in rows if fingerprints.likeness(own, other) >= 0.75) for i, own in rows}
    expected = {(i, group[i], fingerprints.likeness(own, rows[group[i]][1])) for i, own in rows if group[i] != i}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_documents_without_id_keep_their_fingerprint(spark, scratch):
    rows = [(1, PROSE), (2, "another short text"), (None, PROSE), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.edited_fingerprints(spark, scratch).collect()
    assert sorted(r.doc_id for r in found if r.doc_id) == [1, 2]
    own = next(r.fingerprint for r in found if r.doc_id == 1)
    unnumbered = [r for r in found if r.doc_id is None]
    assert {(r.n_chars, r.fingerprint) for r in unnumbered} == {(len(PROSE), own), (0, "")}
    assert all(r.edited_sha256 is r.near_next is r.match is None for r in unnumbered)


def test_benchmark_copies_are_found_at_any_place(spark):
    random = np.random.default_rng(4)
    text = lambda n: " ".join(f"w{random.integers(3000)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([5, 9, 14, 17, 23, 40, 59, 90])] + [(50, None), (51, "")]
    docs = [(100 * i + n, f"{text(n)} {t.upper()} {text(7)}") for i, t in items[:8] for n in range(1, 20)] + ODD + [(9000, text(5000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.add_leaks(frame(spark, docs), benchmark).select("doc_id", F.inline("leaks")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(100 * i + n, i, n) for i in range(8) for n in range(1, 20)}
    assert decontaminate.add_leaks(frame(spark, ODD), benchmark.where("item_id = 50")).where("size(leaks) = 0").count() == len(ODD)


@pytest.mark.parametrize("edit", ["changed", "added", "missing"])
def test_edited_benchmark_copies_are_found(spark, edit):
    # Made-up items and copies; every copy still holds 75 % of its item's shingles.
    random = np.random.default_rng(8)
    items = [[f"w{random.integers(3000)}" for _ in range(n)] for n in (26, 33, 41, 48, 56, 70) for _ in range(5)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        for edits in range(1, 4):
            copy = list(item)
            for place in sorted(random.choice(np.arange(1, len(item) - 1), edits, replace=False), reverse=True):
                copy[place : place + (edit != "added")] = [] if edit == "missing" else [f"new{place}"]
            runs = lambda words: {tuple(words[j : j + 5]) for j in range(len(words) - 4)}
            if len(runs(item) & runs(copy)) >= 0.75 * len(runs(item)):
                docs.append((10 * i + edits, " ".join([*(f"x{j}" for j in range(i)), *copy, *(f"y{j}" for j in range(9))])))
                expected.add((10 * i + edits, i))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.add_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).select("doc_id", F.inline("leaks"))
    assert len(expected) > 50 and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_mix_meets_targets_and_shares_blocks(spark):
    rows = [(i, "w " * (i % 40), s) for i, s in enumerate((["a"] * 900 + ["b"] * 300 + ["c"] * 100 + [None] * 200))]
    sized = materialize(frame(spark, rows).select("doc_id", "source", F.regexp_count("text", F.lit("w")).cast("long").alias("size")))
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2), (None, 3)], "source string, weight int")
    taken = mixing.take_mix(sized, mixing.plan_mix(sized, weights)).collect()
    assert len(taken) == len(rows)
    size, got, target = Counter(), Counter(), {}
    shards = Counter(x for r in taken for x in r.shards)
    for r in taken:
        size[r.source] += r["size"]
        got[r.source] += r["size"] * len(r.shards)
        target[r.source] = r.target
        assert len(r.shards) <= 2
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(got[s] - target[s]) <= 40 for s in size)
    assert len(shards) == 2**mixing.LEVELS and max(shards.values()) < 2 * min(shards.values())
    assert sorted(taken) == sorted(mixing.take_mix(sized, mixing.plan_mix(sized, weights)).collect())
    assert mixing.plan_mix(sized.limit(0), weights).count() == 0


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 3.0, 10.0), ("b", 1.0, 100.0), ("c", 2.0, 50.0), ("d", 1.0, 0.0)], "source string, weight double, source_size double")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 120.0, "c": 100.0, "d": 0.0})


def test_toxicity_orders_severity(spark):
    # Made-up insults stand for toxic wording.
    random = np.random.default_rng(6)
    rows = []
    for i in range(900):
        grade = i % 3
        rows.append((" ".join([f"w{random.integers(200)}" for _ in range(30)] + ["zorbag"] * (grade > 0) + ["vilkrust"] * (grade > 1)), grade))
    labelled = spark.createDataFrame(rows, "text string, grade int")
    model = toxicity.fit_toxicity(labelled)
    docs = frame(spark, [(1, "w1 w2 w3"), (2, "w1 Zorbag, w2"), (3, "zorbag vilkrust!")] + ODD[:3])
    found = toxicity.score_toxicity(docs, model).where("text RLIKE '^[wz]'").orderBy("doc_id").collect()
    assert [r.toxic for r in found] == [False, True, True]
    assert found[0].severity < found[1].severity < found[2].severity and (np.diff(model.thresholds) >= 0).all()
    assert not toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled.limit(0))).where("toxic").count()


def test_every_language_is_learned_also_from_copies(spark):
    # Made-up languages: one has copies of a single text only, 205 have one text each.
    copied = "zu bla fo wem kro dit sann ul mipp"
    rows = [(copied, "copied")] * 3000 + [(f"word{i} tok{i * 7} " * 5, f"l{i}") for i in range(205)] + [("no language", None), ("123", "digits")]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert len(learned) == 206 and all(learned.values()) and next(iter(learned)) == "copied"
    assert language.identify_language(spark.createDataFrame([(copied + " ul fo",)], "text string"), learned).first().lang_pred == "copied"
    assert language.learn_dictionaries(spark.createDataFrame([], "text string, lang string")) == {}


def test_language_by_compression(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held = F.pmod("doc_id", F.lit(3)) == 0
    learned = language.learn_dictionaries(docs.where(~held))
    found = language.identify_language(docs.where(held), learned)
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    odd = {r.doc_id: r for r in language.identify_language(frame(spark, ODD + [(30, "123 !?")]), learned).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 30)] == ["und"] * 4 and odd[7].lang_pred in learned and not odd[1].reliable
    assert language.identify_language(frame(spark, ODD), {}).where("lang_pred = 'und'").count() == len(ODD)


def test_warc_round_trip_and_single_record(spark):
    payloads = [(1, "http://a/é b", "x" * 2000, None), (2, None, "é\r\n\r\nWARC/1.1", None), (3, "u", None, None), (4, "u", "x" * 2000, 1), (None, "u", "y", None)]
    rows = [(i, u, p, hashlib.sha1((p or "").encode()).hexdigest(), len((p or "").encode()), r) for i, u, p, r in payloads]
    records = spark.createDataFrame(rows, "id long, url string, payload string, digest string, payload_bytes long, refers_to long")
    index = materialize(warc.write_bundles(records, f"{work_root(spark, 'warc')}/bundles"))
    found = {r.id: r for r in warc.read_frames(warc.bundle_frames(index.select("bundle").distinct())).collect()}
    assert len(found) == 5 and bytes(found[2].payload).decode() == payloads[1][2] and found[3].payload_bytes == 0
    assert (found[4].record_type, found[4].refers_to, found[4].payload) == ("revisit", 1, None)
    assert all(found[i].payload_digest == d for i, _, _, d, _, _ in rows)
    one = index.where("id = 2").first()
    part = warc.read_frame(one.bundle, one.frame_offset, one.frame_bytes)[one.record_offset :][: one.record_bytes]
    assert next(warc.parse_records(part))["id"] == 2


def test_token_counts_survive_repeated_batches(spark):
    store = work_root(spark, "tokens")
    change = lambda rows: spark.createDataFrame(rows, "source string, lang string, version string, tokens long, sign int")
    first = change([("a", "en", "v1", 10, 1), ("a", "en", "v1", 5, 1), (None, None, "v1", 7, 1), ("b", "en", "v1", 3, 1)])
    later = change([("a", "en", "v1", 5, -1), ("a", "en", "v1", 6, 1), ("b", "en", "v1", 3, -1), ("a", "en", "v2", None, 1)])
    for batch, rows in (("1", first), ("2/x", later), ("1", first), ("2/x", later)):
        token_counts.commit_batch(rows, store, batch)
    found = {tuple(r) for r in token_counts.token_totals(spark, store).collect()}
    assert found == {("a", "en", "v1", 2, 16), (None, None, "v1", 1, 7), ("a", "en", "v2", 1, 0)}


def test_base_scores_match_plain_counts(spark):
    rows = ODD + [(20 + i, f"the cat sat on mat {i % 7}") for i in range(60)]
    docs = frame(spark, rows).withColumn("training", F.col("doc_id") % 5 != 0)
    counts = Counter(w for i, t in rows if i % 5 for w in [*words(t), "\n"])
    total = sum(counts.values())
    found = language_model.score_documents(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        own = [*words(dict(rows)[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert math.isfinite(r.score) and r.score < 0
    assert language_model.score_documents(docs.where("doc_id < 0")).count() == 0


def test_network_learns_an_order_of_classes():
    run = np.tile([1, 2, 3, 4, 5, 0], 4000).astype(np.uint8)
    model = recurrent.start(8)
    for _ in range(4):
        model = recurrent.train(model, run, 0.02)
    scores = recurrent.score(model, np.array([1, 2, 3, 4, 5, 0, 5, 4, 3, 2, 1, 0]), np.array([0, 6, 12]))
    assert scores[0] > -0.5 and scores[1] < -5
