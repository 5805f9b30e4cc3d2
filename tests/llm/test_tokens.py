"""Token blocks and packing against the tokenizers library and plain counting."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casewatch.llm.packing import fullest_combination, pack_documents, plan_sequences
from casewatch.llm.token_files import encode_blocks, open_block, pack_block, read_tokens, sample_dictionary
from casewatch.llm.tokenizing import byte_encoder, tokenizer_file, word_encoder

# Texts made up for the test.
ODD = ["", None, " ", "a", "Thé  cat \n sat.\x1c! x", "x" * 30_000, "İİ K K é", "<|endoftext|> end <|startoftext|>",
       "don't  stop\n\n\n now \t 12345", "日本語 text 🙂🙂", "same text", "same text", "word " * 5_000,
       "\x00 a\x01b", "ΟΔΟΣ ΟΣ", "<|ENDOFTEXT|>", "\u0558new letter\u088f old", "A\u030a e\u0301 I\u0307", "a\x85b\u3000c"]


def expected(name, text):
    t = Tokenizer.from_file(tokenizer_file(name))
    return np.array(t.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_encoders_equal_the_library():
    rng = random.Random(7)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("abcdefgh .,'\n\tTÉéß1", k=300)) for _ in range(60)]
    words, blobs = word_encoder(tokenizer_file("word_bpe_49k.json")), byte_encoder(tokenizer_file("byte_bpe_50k.json"))
    for text, ids in zip(texts, words.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == expected("word_bpe_49k.json", text).tolist()
        assert blobs.encode(text).tolist() == expected("byte_bpe_50k.json", text).tolist()


def test_words_of_every_character():
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = [f"A{chr(c)}b {chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(texts), 20_000):
        own = word_encoder(tokenizer_file("word_bpe_49k.json")).encode(pa.array(texts[i:i + 20_000]))
        assert [e.ids for e in library.encode_batch(texts[i:i + 20_000], add_special_tokens=False)] == [ids.tolist() for ids in own]


def test_block_opens_single_documents():
    arrays = [np.arange(n, dtype="<u4") for n in (0, 5, 70_00)]
    block = pack_block(arrays, b"", 2)
    assert [a.tolist() for a in open_block(block, b"", [2, 0])] == [arrays[2].tolist(), []]
    with pytest.raises(ValueError):
        next(open_block(block, b"another dictionary"))


def test_token_blocks_round_trip(spark):
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, part int")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    dictionary = sample_dictionary(docs, tokenizer)
    got = read_tokens(encode_blocks(docs, tokenizer, dictionary, 2, block_tokens=1000), dictionary).collect()
    start = 0
    for row in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.append(expected("word_bpe_49k.json", ODD[3 if row.doc_id is None else row.doc_id]), np.uint32(2)).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(ODD)
    assert read_tokens(encode_blocks(docs.limit(0), tokenizer, dictionary, 2), dictionary).collect() == []


def test_fullest_combination_is_the_best_subset():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.randint(1, 20) for _ in range(rng.randint(1, 9)))
        sums = {0}
        rest = counts - Counter({max(counts): 1})
        for n in rest.elements():
            sums |= {s + n for s in sums}
        got = fullest_combination(dict(counts), 20)
        assert not got - counts and sum(got.elements()) == max(counts) + max(s for s in sums if s + max(counts) <= 20)


def test_plan_uses_every_length():
    counts = {2048: 5, 1000: 7, 48: 3, 1: 90}
    used = Counter()
    for times, chosen in plan_sequences(counts, 2048):
        assert sum(chosen.elements()) <= 2048
        for n, k in chosen.items():
            used[n] += times * k
    assert used == Counter(counts)


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(ODD * 3)], "doc_id long, text string, deal string")
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for doc_id, cut in pieces.items():
        n = len(expected("byte_bpe_50k.json", (ODD * 3)[3 if doc_id is None else doc_id])) + 1
        assert sum(length for _, _, length in cut) == n
        assert all(length == 256 for piece, _, length in cut if piece) and sorted(cut)[0][1] == 0
    assert len(pieces) == len(ODD) * 3
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 256) + 1
    assert pack_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).collect() == []
