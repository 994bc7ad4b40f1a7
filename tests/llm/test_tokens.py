"""Token ids, counts, packing and token files against the tokenizers library. All texts are made up."""

import os
import random

import numpy as np
import pytest

from tidewater.llm import packing, token_counts, token_store
from tidewater.llm.id_codec import BLOCK_IDS, MAX_ID, decode_blocks, encode_blocks
from tidewater.llm.pretokens import PieceTable

PARTS = ["a", "b", " ", "  ", "\n", "'s", "'", "'re", "'ll x", "1", "23", "é", "É", "Σ", "ΑΣ ", "!", "\t", "<|endoftext|>",
         "漢字", "\x1c", "　", "İ", "'ve", "'d'", "٣", "\U0001F600", "\r\n", " '", "<|startoftext|>", "’", "hello World"]


def made_up_texts(n=3000):
    choice = random.Random(5)
    texts = ["".join(choice.choice(PARTS) for _ in range(choice.randint(0, 30))) for _ in range(n)]
    return [*texts, None, "", "word " * 300_000, "x" * 50]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(tokenizer_dir, name):
    table = PieceTable(os.path.join(tokenizer_dir, name))
    texts = made_up_texts()
    want = [e.ids for e in table.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = [(i, ids.tolist()) for i, ids in table.encode(texts)]
    assert got == list(enumerate(want))


def test_words_made_to_share_a_hash(tokenizer_dir):
    """Made-up words of equal power sums, which polynomial hashes of 64 bits can't tell apart."""
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    table = PieceTable(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    want = [e.ids for e in table.tokenizer.encode_batch([one, other], add_special_tokens=False)]
    assert want[0] != want[1]
    assert [ids.tolist() for _, ids in table.encode([one, other])] == want


def test_codec_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for n in (0, 1, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS):
        for ids in (rng.integers(0, MAX_ID + 1, n), rng.integers(0, 3, n), np.full(n, MAX_ID)):
            assert (decode_blocks(encode_blocks(ids), n) == ids).all()
    codes = encode_blocks(np.arange(100))
    with pytest.raises(ValueError):
        decode_blocks([codes[0][:-1] + b"\x00\x01"], 100)


def test_closest_fill_is_the_best_subset():
    choice = random.Random(3)
    for _ in range(200):
        items = [choice.randint(1, 20) for _ in range(choice.randint(0, 8))]
        capacity = choice.randint(0, 40)
        counts = {n: items.count(n) for n in items}
        chosen = packing.closest_fill(counts, capacity)
        assert all(chosen[n] <= counts[n] for n in chosen)
        sums = {sum(x for i, x in enumerate(items) if mask >> i & 1) for mask in range(1 << len(items))}
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= capacity)


def test_spark_operators(spark, tokenizer_dir, scratch_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = made_up_texts(300)
    rows = [(None if i == 7 else i // 2, t, 5) for i, t in enumerate(texts)]  # repeated and null ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").repartition(3)
    library = PieceTable(path).tokenizer
    size = {t: len(library.encode(t or "", add_special_tokens=False).ids) for t in texts}
    assert all(r.n_tokens == size[r.text] for r in token_counts.count_tokens(docs, path).collect())

    pieces = packing.pack_documents(docs, path, end_id=9, capacity=64).collect()
    assert sum(r.length for r in pieces) == sum(size[t] + 1 for t in texts)
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == r.length
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 and n <= 64 for n in sequences.values())

    folder = os.path.join(scratch_dir, "ids")
    token_store.write_token_files(docs, folder, path, end_id=9)
    found = sorted((r.doc_id if r.doc_id is not None else -1, list(r.ids)) for r in token_store.read_token_files(spark, folder).collect())
    want = sorted((-1 if d is None else d, [*library.encode(t or "", add_special_tokens=False).ids, 9]) for d, t, _ in rows)
    assert found == want

    none = docs.limit(0)
    assert packing.pack_documents(none, path, end_id=9).count() == token_counts.count_tokens(none, path).count() == 0


def test_frequent_ids_take_few_bits():
    choice = np.random.default_rng(3)
    ids = choice.choice([40_000, 41_111, 47_000, 48_123], 100_000)  # two bits each
    codes = encode_blocks(ids)
    assert (decode_blocks(codes, len(ids)) == ids).all()
    assert 8 * sum(map(len, codes)) < 3 * len(ids)
