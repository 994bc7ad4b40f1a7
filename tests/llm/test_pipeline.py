"""The corpus pipeline as a whole, on a small corpus made up for this test."""

import base64
import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_takes_what_it_should(spark, scratch_dir, tokenizer_dir):
    draw = random.Random(1)
    syllables = {"aa": ["ba", "lo", "mi", "ne", "ru"], "bb": ["schru", "tz", "pf", "en", "kla"]}

    def prose(lang, n_words):
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n_words))

    texts = {i: (prose(lang, 120), lang) for i, lang in ((i, "aa" if i % 2 else "bb") for i in range(60))}
    item = prose("aa", 15)
    words = texts[5][0].split()
    texts |= {
        100: (texts[3][0].upper(), "aa"),  # equal but for case: the larger id stays
        101: (" ".join([*words[:-2], "other", "end"]), "aa"),  # nearly equal: the smaller id stays
        102: (f"{prose('aa', 50)} {item} {prose('aa', 50)}", "aa"),  # quotes the benchmark
        103: (base64.b64encode(draw.randbytes(600)).decode(), None),
        104: (None, "aa"),
        105: ("12 34 !", None),
    }
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, (t, lang) in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    gone = {"language": {103, 104, 105}, "exact_dedup": {3}, "near_dedup": {101}, "decontamination": {102}}
    kept, left = docs, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        left -= gone[name]
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(left), name

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    pieces = {}
    for r in sorted(corpus_pipeline.run(spark, scratch_dir).collect(), key=lambda r: (r.doc_id, r.start)):
        pieces.setdefault(r.doc_id, []).extend(r.ids)
    assert pieces.keys() == left
    for i, ids in pieces.items():
        assert np.array_equal(ids, [*tokenizer.encode(texts[i][0], add_special_tokens=False).ids, 1])
