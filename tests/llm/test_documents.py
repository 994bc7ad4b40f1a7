"""Deduplication, decontamination and language identification on small made-up texts."""

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import decontamination, exact_dedup, language, near_duplicates


def words(seed, n):
    choice = random.Random(seed)
    return [f"w{choice.randrange(10_000)}" for _ in range(n)]


def test_exact_copies(spark):
    long = " ".join(words(1, 5000))
    rows = [(1, "Same Text", "x"), (2, "same text", "x"), (3, None, "x"), (4, "", "x"), (5, long, "x"), (9, long.upper(), "x"),
            (9, long.upper(), "x"), (6, long + "!", "x"), (None, "same text", "x"), (7, "É", "x"), (8, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    found = {(r["__id"], r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    assert found == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True), (5, 9, 3, False),
                     (9, 9, 3, True), (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True)}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 6, 7, 8, 9]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 3000)  # so that some regions take several blocks
    choice, rows = random.Random(2), [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (4, "one")]
    for family in range(6):
        base = words(family, choice.choice([6, 40, 300]))
        for _ in range(15):  # drifting copies, so that chains of links form
            if choice.random() < 0.7:
                base = list(base)
                base[choice.randrange(len(base))] = "changed"
            rows.append((len(rows), " ".join(base)))
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([*rows, (None, "one two")], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets} | {None: (1, None)}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == {*root.values(), None}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_common_passages_connect_nothing(spark, scratch_dir):
    passage = words(1, 20)
    texts = [passage + words(2, 30), passage + words(2, 30) + ["end"], *(passage + words(i, 30) for i in range(3, 40))]
    rest = spark.createDataFrame([(0, i, " ".join(t)) for i, t in enumerate(texts)], "root long, doc_id long, text string")
    edges = near_duplicates._sharing_rare_shingles(rest, 80, f"{scratch_dir}/shingles")
    assert {tuple(r) for r in edges.collect()} == {(1, 0)}
    # All uses of a shingle in one task would be slow for a passage of many documents.
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [dense_rank" in plan and "Window [count" not in plan


def test_links_within_a_region():
    choice = random.Random(6)
    sets = [np.unique(np.array(choice.sample(range(24), choice.randint(14, 20)), np.uint64)) for _ in range(150)]
    groups = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                groups = [groups[a] if g == groups[b] else g for g in groups]
    found = list(range(len(sets)))
    for a, b in near_duplicates.link_region(sets, 80, np.zeros(len(sets), bool)):
        found = [found[a] if g == found[b] else g for g in found]
    assert len(set(groups)) == len(set(found)) == len(set(zip(groups, found))) > 1


def test_benchmark_passages(spark):
    passage = words(3, 14)
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "Yes"), (3, "a b c d"), (4, None), (5, "...")], "item_id int, text string")
    rows = [(1, "x y " + " ".join(passage[2:13]).upper() + "! z", "k"), (2, " ".join(passage[:9]), "k"), (3, "oh, yes", "k"),
            (4, "q A b, c d e", "k"), (5, None, "k"), (None, "yes", "k"), (6, "clean", "k"), (6, "clean", "k")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, items string")
    marked = {r.doc_id: (r.hit_words, r["items"]) for r in decontamination.mark_contamination(docs, items).collect()}
    assert marked == {1: (list(range(2, 13)), ["1"]), 2: (None, None), 3: ([1], ["2"]), 4: ([1, 2, 3, 4], ["3"]), 5: (None, None),
                      None: ([0], ["2"]), 6: (None, None)}
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [2, 5, 6, 6]
    cut = {r.doc_id: r.text for r in decontamination.remove_contaminated(docs, items, unit="span").collect()}
    assert (cut[1], cut[4], cut[6], cut[5]) == ("x y z", "q e", "clean", None)
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == len(rows)


def test_languages_are_told_apart(spark):
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["schru", "tz", "pf"]}
    rows = []
    for i in range(300):
        lang = "aa" if i % 3 else "bb"
        choice = random.Random(i)
        rows.append((i, " ".join("".join(choice.choices(syllables[lang], k=3)) for _ in range(20)), lang))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train(docs.where("doc_id < 200"), fit_rows=100)
    odd = spark.createDataFrame([(1000, None, None), (1001, "12 !?", None)], docs.schema)
    found = language.identify_languages(docs.where("doc_id >= 200").unionByName(odd), model).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    assert language.train(docs.limit(0)).predict("text") == ("und", 0.0)


def test_encoded_texts_are_dropped(spark):
    syllables = {"aa": ["ba", "lo", "mi", "ne"], "bb": ["schru", "tz", "pf", "en"]}
    rows = []
    for i in range(300):
        choice = random.Random(i)
        lang = choice.choice(["aa", "bb"])
        rows.append((i, " ".join("".join(choice.choices(syllables[lang], k=3)) for _ in range(40)), lang))
    code = base64.b64encode(random.Random(0).randbytes(900)).decode()
    odd = [(1000, code, None), (1001, code[::-1], None), (1002, "12 !?", "aa"), (1003, None, "bb"), (1004, "OK", None), (1005, "καλημέρα κόσμε " * 9, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string")
    docs = docs.withColumns({"lang_pred": F.lit("own"), "score": F.lit(-1)})  # not the model's
    kept = language.drop_encoded(docs)
    assert kept.columns == docs.columns
    assert kept.where("lang_pred = 'own' and score = -1").count() == kept.count()
    assert sorted(r.doc_id for r in kept.collect()) == [*range(300), 1004, 1005]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.drop_encoded(unlabelled).count() == 304  # nothing to learn from, so only texts without letters go


def test_every_labelled_text_teaches_what_is_encoded(spark, monkeypatch):
    seen, fit = [], language.train_on_all
    monkeypatch.setattr(language, "train_on_all", lambda texts, *rest: seen.append(texts.count()) or fit(texts, *rest))
    docs = spark.range(6000).selectExpr("id doc_id", "repeat(concat('some words of row ', id, ' '), 4) text", "if(id % 10 = 0, null, 'en') lang")
    assert language.drop_encoded(docs).count() == 6000
    assert seen == [2 * 5400]  # each with an encoded one


def test_copies_leave_room_for_other_languages(spark):
    rows = [(" lomi ba" * i, "aa") for i in range(1, 20)] + [(" tzpf schru" * i, "bb") for i in range(1, 20)]
    copied = [("loba milo" + " ba" * 117, "aa")] * 1000  # its hash is small, so it is drawn
    model = language.train(spark.createDataFrame(rows + copied, "text string, lang string"), fit_rows=20)
    assert [model.predict(t)[0] for t in ("lomi balo", "schrutz pf")] == ["aa", "bb"]


def test_keys_find_only_close_texts():
    with pytest.raises(ValueError):
        near_duplicates.near_duplicate_classes(None, percent=50)
