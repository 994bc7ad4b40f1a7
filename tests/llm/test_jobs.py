"""The corpus jobs over whole tables, odd rows included, against plain restatements of their results."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(odd):
    rows = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{odd}/documents.parquet' ORDER BY doc_id").fetchall()
    assert len({i for i, _ in rows}) == len(rows)
    return dict(rows)


def token_ids(tokenizer_dir, name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {i: np.array([*e.ids, end], "<u4") for i, e in zip(texts, encoded)}


def test_pieces_hold_every_id_once(spark, odd, texts, tokenizer_dir):
    ids = token_ids(tokenizer_dir, "word_bpe_49k.json", texts, 1)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_corpus(spark, odd).collect():
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    for parts, total in [*((pieces[i], len(ids[i])) for i in texts), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total is not None else at <= 2048


def test_token_files_place_every_document(spark, odd, texts, tokenizer_dir):
    ids = token_ids(tokenizer_dir, "byte_bpe_50k.json", texts, 2)
    want, start = set(), 0
    for i in sorted(texts):
        want.add((i, start, len(ids[i]), zlib.crc32(ids[i].tobytes())))
        start += len(ids[i])
    assert {tuple(r) for r in jobs.store_token_ids(spark, odd).collect()} == want
    counted = {tuple(r) for r in jobs.count_document_tokens(spark, odd).collect()}
    assert counted == {(i, len(t.encode()), len(ids[i]) - 1, len(ids[i]) > 1025) for i, t in texts.items()}


def test_copies(spark, odd, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text.translate(LOWER)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    rows = jobs.find_document_copies(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {tuple(r) for r in rows} == want


def test_near_duplicates(spark, odd, texts):
    sets, holders = {}, defaultdict(list)
    for i, text in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0D]+", text.translate(LOWER)) if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        shared = defaultdict(int)
        for shingle in own:
            for j in holders[shingle]:
                shared[j] += 1
        for j, n in shared.items():
            if j < i and 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert {tuple(r) for r in jobs.find_near_duplicates(spark, odd).collect()} == {(i, len(sets[i]), find(i)) for i in texts}
