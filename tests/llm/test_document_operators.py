"""Small tables with odd rows: nulls, empty texts, repeats, ties and extra columns."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import (byte_network, column_scan, context_tree, jaccard_join, jobs, mixing, piece_codec, pseudonyms,
                          quality_rules, rank_profiles, term_pairs)

WORDS = ["river", "stone", "light", "paper", "garden", "window", "market", "silver", "morning", "bridge", "letter", "orange"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


ODD = [(1, None, "a"), (2, "", "a"), (3, "   \n", None), (None, "one two three", "b"), (4, prose(4, 30_000), "b"),
       (5, prose(5, 60), "a"), (5, prose(5, 60), "a"), (6, "É \U0001F600 \x00 <s> ▁", "a")]


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_codec.read_model(spark, path)
    docs = table(spark, ODD + [(7, "a" * 500 + "  bb\t\r\n" + "ab" * 300, "a")])
    ids = docs.withColumn("ids", piece_codec.encode_ids(F.col("text"), model))
    for row in ids.withColumn("back", piece_codec.decode_ids(F.col("ids"), model)).collect():
        want = lib.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == want and row["back"] == lib.decode(want)
    codec = piece_codec.PieceCodec(model)
    assert codec.decode([3 + 0xE2, 3 + 0x82, 3 + 65]) == lib.decode([3 + 0xE2, 3 + 0x82, 3 + 65])


def test_similar_groups_equal_all_pairs(spark):
    rng, rows = random.Random(1), list(ODD)
    for family in range(12):  # near copies with more and more changed words, and copies of copies
        text = prose(100 + family, rng.choice([5, 9, 14, 40, 150])).split()
        for copy in range(12):
            text = [w if rng.random() > 0.012 else "x%d" % rng.randrange(999) for w in text]
            rows.append((1000 + 20 * family + copy, " ".join(text), "a"))
    got = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in jaccard_join.similar_groups(table(spark, rows)).collect()}
    sets = [(i, {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
            for i, t, _ in rows if i is not None for w in [(t or "").lower().split()]]
    root = {i: i for i, _ in sets}
    for _ in range(30):
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert all(got[i, len(s)] == root[i] for i, s in sets)
    assert got[None, 1] is None  # a row without an id comes back, linked with nothing
    assert jaccard_join.similar_groups(table(spark, [])).count() == 0


def test_large_groups_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARD", 20)
    rng, rows, text = random.Random(2), [], prose(7, 60).split()
    for copy in range(150):  # a chain: each copy is near the one before, the last is far from the first
        if copy % 3 == 0:
            text = [*text[1:], "z%d" % copy]
        rows.append((copy, " ".join(text), "a"))
    rows += [(500 + i, " ".join(prose(8, 80).split()[:79] + ["y%d" % i]), "a") for i in range(150)]
    rng.shuffle(rows)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(table(spark, rows)).collect()}
    assert {got[i] for i in range(150)} == {0} and {got[500 + i] for i in range(150)} == {500}


def test_vectors_found_by_brute_force(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(600, 20))
    data[7] = data[3]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(600, None), (601, [0.0] * 20), (602, [float("nan")] * 20), (None, [1.0] * 20)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = column_scan.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    hits = 0
    for i in range(0, 600, 20):
        far = np.sqrt(((data - data[i]) ** 2).sum(1))
        best = [j for j in np.lexsort((np.arange(600), far)) if j != i][:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == i)
        assert len(mine) == 5 and all(abs(s - far[j]) < 1e-12 for _, j, s in mine)
        hits += len({j for _, j, _ in mine} & set(best))
    assert hits >= 0.9 * 150
    assert column_scan.nearest(vectors.limit(0), vectors, 5).count() == 0


def test_likelihoods_sum_and_equal_word_counts(spark):
    docs = table(spark, ODD).withColumn("train", F.coalesce(F.col("doc_id") != 5, F.lit(False)))
    rows = context_tree.score(docs.drop("source")).collect()
    assert len(rows) == len(ODD) and all(r["score"] < 0 for r in rows)
    counts = Counter(w for i, t, _ in ODD if i not in (None, 5) for w in [*(t or "").lower().split(" "), None] if w is None or w.strip())
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    assert {r["n_known"] for r in rows if r["doc_id"] == 5} == {1 + sum(w in counts for w in prose(5, 60).split())}


def test_context_tree_shares_add_up_to_one(spark):
    docs = spark.createDataFrame([("abracadabra", True), ("abc", False)] + [("abr" + chr(c), False) for c in range(97, 110)], "text string, train boolean")
    total = sum(10 ** r["log_p"] for r in context_tree.learn(docs).collect() if r["gram"] >> 8 == int.from_bytes(b"\0abr", "big"))
    assert 0.4 < total <= 1


def test_pseudonyms_keep_formats_and_links(spark):
    # all values are made up for this test
    text = ("card 4111 1111 1111 1111 and 4111111111111111, not 4111111111111112; mail jo.doe7@mail.example.com, "
            "born 1984-02-29 or 29.02.1984, host 10.20.30.40 not 999.1.1.1, call +1 (555) 010-7788, password=abc123def456, "
            "DE89 3704 0044 0532 0130 00")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "see 4111111111111111")], "doc_id long, text string")
    rows = {r["doc_id"]: r["p"] for r in docs.select("doc_id", pseudonyms.pseudonymise(F.col("text"), "k").alias("p")).collect()}
    new = rows[1]["text"]
    assert rows[1]["n_values"] == 9 and len(new) == len(text) - len("10.20.30.40") + len(new.split("host ")[1].split(" ")[0])
    for kept in ("4111111111111112", "999.1.1.1", "@mail.example.com", "password=", "+1 (", "DE"):
        assert kept in new
    for gone in ("4111 1111 1111 1111", "jo.doe7", "1984-02-29", "10.20.30.40", "010-7788", "abc123def456", "0532 0130"):
        assert gone not in new
    card = new.split("and ")[1].split(",")[0]
    assert new.split("card ")[1][:19].replace(" ", "") == card and rows[4]["text"] == "see " + card
    assert rows[2] == (None, 0) and rows[3] == ("", 0)


def test_pseudonyms_of_neighbouring_values(spark):
    # all values are made up for this test
    card, phone, host = "4111 1111 1111 1111", "+1 (826) 555-4081", "190.137.223.204"
    local, other, abroad = "555-123-4567", "555-987-6543", "+44 20 7946 0958"
    iban, day = "ES91 2100 0418 4502 0005 1332", "1984-02-29"
    alone = [card, phone, host, local, other, abroad, iban, day, "jo.doe7@mail.example.com", "020 7946 0321", "123-45-6789", "555.123.9999"]
    rows = [[v] for v in alone] + [[a, b] for a in alone for b in alone] + [["1234", card], [card, "12/25"], [card, "123", phone]]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "id long, text string")
    got = {r["id"]: r["p"] for r in docs.select("id", pseudonyms.pseudonymise(F.col("text"), "k").alias("p")).collect()}
    new = {v: got[i]["text"] for i, v in enumerate(alone)}
    assert all(v != new[v] for v in alone)
    for i, row in enumerate(rows):
        assert got[i] == (" ".join(new.get(v, v) for v in row), sum(v in new for v in row)), row


def test_pseudonyms_of_local_forms_are_linked(spark):
    # all values are made up for this test
    values = ["555-123-4567", "555.123.4567", "5551234567", "123-45-6789", "020 7946 0958", "0161 496 0000", "2020/12/10", "2020-12-10", "10/12/2020"]
    kept = ["1700000000", "1.2.3", "100 200 300", "2020/13/45", "1.555.123.4567"]
    docs = spark.createDataFrame([(f"on {v}, yes",) for v in values + kept], "text string")
    got = {r["text"][3:-5]: r["p"] for r in docs.select("text", pseudonyms.pseudonymise(F.col("text"), "k").alias("p")).collect()}
    assert all(got[v]["n_values"] == 1 and v not in got[v]["text"] for v in values)
    assert all(got[v] == (f"on {v}, yes", 0) for v in kept)
    digits = {v: "".join(c for c in got[v]["text"] if c.isdigit()) for v in values}
    assert digits["555-123-4567"] == digits["555.123.4567"] == digits["5551234567"]
    assert digits["2020/12/10"] == digits["2020-12-10"]


def test_pseudonyms_in_long_runs_of_numbers(spark):
    """A run of numbers is cut into stretches; a value across the cut is still found, and found once."""
    # all values are made up for this test
    card = "4111 1111 1111 1111"
    texts = [" ".join(["12"] * n + [card] + ["12"] * m) for n, m in ((0, 0), (3, 9), (40, 2), (41, 60), (500, 500))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pseudonyms.pseudonymise(F.col("text"), "k").alias("p")).collect()
    new = rows[0]["p"]["text"]
    for r in rows:
        assert len(r["p"]["text"]) == len(r["text"]) and card not in r["p"]["text"]
    assert new != card and rows[1]["p"]["text"].count("12 ") >= 3


def test_no_key_stands_in_the_code(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    assert pseudonyms.secret_key() != pseudonyms.secret_key()
    monkeypatch.setenv("PSEUDONYM_KEY", "made up for this test")
    assert pseudonyms.secret_key() == "made up for this test"


def test_number_permutation_is_one_to_one(spark):
    got = spark.range(30).select(pseudonyms.permute_number(F.col("id"), "k", "t", 5, 6).alias("x")).collect()
    assert sorted(r["x"] for r in got) == list(range(30))


def test_quality_rules_count_and_judge(spark):
    text = "a b c a b c\n\nsame line\nsame line\n" + "| # " * 3
    docs = table(spark, [*ODD, (9, text, "a")])
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs, np.zeros(quality_rules.SLOTS)).collect()}
    assert (rows[9]["n_words"], rows[9]["n_symbols"], rows[9]["n_dup_lines"], rows[9]["n_repeat_words"]) == (16, 6, 1, 12)
    assert rows[1]["n_words"] == 0 and not rows[1]["kept"] and rows[4]["kept"]


def test_mix_keeps_targets_and_reruns_agree(spark):
    rows = [(i, prose(i, 20 + i % 50), "abc"[i % 3]) for i in range(900)] + ODD
    mixed = mixing.mix(table(spark, rows).withColumn("size", F.lit(1)))
    assert mixing.mix(table(spark, rows).withColumns({c: F.lit(1) for c in ("_id", "_text", "_key", "_from", "digest")})).count() == len(rows)
    once = sorted(map(str, mixed.collect()))
    assert len(once) == len(rows) and once == sorted(map(str, mixing.mix(table(spark, rows).withColumn("size", F.lit(1))).collect()))
    sums = mixed.where("source = 'c'").agg(F.sum(F.col("mix_copies") * F.col("mix_size")), F.first("mix_target")).first()
    assert abs(sums[0] - sums[1]) < 0.02 * sums[1]
    assert mixed.where("mix_copies > 2").count() == 0


@pytest.mark.parametrize("module", [byte_network, term_pairs])
def test_classifiers_tell_held_out_texts(module):
    good = [prose(i, 40 + i % 60) for i in range(300)]
    bad = [g.upper().replace(" ", "!! ") + " clown" for g in good]
    texts, labels = good + bad, [0] * 300 + [1] * 300
    model = module.fit(texts[::2], labels[::2])
    left = [t.encode() for t in texts[1::2]] if module is byte_network else texts[1::2]
    assert (((module.probabilities(model, left) >= 0.7) == np.array(labels[1::2])).mean()) > 0.97
    assert module.probabilities(module.fit([], []), [b"" if module is byte_network else ""])[0] == 0.5


def test_pairs_tell_where_single_terms_do_not():
    texts = [prose(i, 30) + " clown" * (i % 2) + " nurses" * (i // 2 % 2) for i in range(1600)]
    labels = [i % 2 ^ i // 2 % 2 for i in range(1600)]
    model = term_pairs.fit(texts[:1200], labels[:1200])
    assert ((term_pairs.probabilities(model, texts[1200:]) >= 0.5) == np.array(labels[1200:])).mean() > 0.95


def test_languages_by_profile(spark):
    rows = [("en", "the cat and the other thing with that"), ("fr", "le chat et les autres choses avec cela"), (None, "x"), ("en", None)]
    profiles = rank_profiles.pack_profiles(rank_profiles.learn_profiles(spark.createDataFrame(rows, "lang string, text string")))
    asked = spark.createDataFrame([("the thing and that",), ("les choses et le chat",), ("12 !",), (None,), ("",), ("½ ² ①",)], "text string")
    got = [r["p"]["lang_pred"] for r in asked.select(rank_profiles.identify(F.col("text"), profiles).alias("p")).collect()]
    assert got == ["en", "fr", "und", "und", "und", "und"]


def test_words_for_profiles_are_letters_only_and_found_fast():
    assert rank_profiles._words("Ab1c ½x ²é_ü ①") == ["ab", "c", "x", "é", "ü"]
    text = prose(9, 100_000)
    began = time.process_time()
    plain = re.findall(r"\w+", text.lower())
    middle = time.process_time()
    assert len(rank_profiles._words(text)) == len(plain)
    assert time.process_time() - middle < 5 * (middle - began)


def test_byte_network_needs_little_memory_for_many_texts():
    net, text = byte_network.fit([], []), prose(10, 1_000).encode()
    tracemalloc.start()
    byte_network.probabilities(net, [text] * 500)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64e6


def test_quality_rules_trust_every_document_labelled_good(spark, tmp_path, monkeypatch):
    spark.range(25_000).selectExpr("id AS doc_id", "'a b' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(25_000).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    seen, learn = [], quality_rules.learn_ratios
    monkeypatch.setattr(quality_rules, "learn_ratios", lambda docs, ids: seen.append(ids.count()) or learn(docs, ids))
    assert jobs.quality_rules(spark, str(tmp_path)).count() == 25_000
    assert seen == [25_000]


def test_quality_rules_mark_few_texts_as_they_mark_many(spark):
    docs = table(spark, [(1, "a b", "a"), (2, "c", "a")])
    found = quality_rules.marked(docs, spark.createDataFrame([(2,)], "doc_id long"))
    assert {r["doc_id"]: r["_trusted"] for r in found.collect()} == {1: None, 2: 1}
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_similar_groups_leave_no_shuffle_files_of_ended_steps(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before = shuffled()
    jaccard_join.similar_groups(table(spark, [(i, prose(i % 20, 60), "a") for i in range(40)]).select("doc_id", "text"))
    for _ in range(50):  # files go in the background
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
