"""The streaming byte-level coder against the tokenizers library."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from casewatch.llm.bpe import byte_bpe, encode_and_decode
from casewatch.llm.tokenizing import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts():
    rng = random.Random(11)
    signs = "abcdefghinorst  .,'\n\tTÉéß1\xa0\N{EN QUAD}\x1c\x85\N{PARTY POPPER}"
    yield from ("", " ", "a  b\n\n c ", "it's  we'll  x", "x<|endoftext|>y <|endoftext|>", " \n b", "!\x1c!")
    for _ in range(300):
        yield "".join(rng.choices(signs, k=rng.randint(1, 200)))


def test_ids_equal_the_library(library):
    for text in texts():
        ids, shown = byte_bpe(PATH).encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert shown == b"".join(b"%d," % i for i in ids)
        assert "".join(byte_bpe(PATH).decode(ids, step=3)) == text


def test_long_runs_stream_through_the_window(library):
    rng, coder = random.Random(5), byte_bpe(PATH)
    for signs in ("ab", "abcdefghijklmnopqrstuvwxyz", "theraionesdt", "a"):
        run = "".join(rng.choices(signs, k=5 * coder.window))
        assert list(coder.encode_run(run.encode())) == library.encode(run, add_special_tokens=False).ids


def test_every_row_is_coded(spark, library):
    rows = [(1, "the cat sat", 9), (1, "the cat sat", 9), (None, None, 1), (2, "", None), (3, "é" * 20_000, 1)]
    got = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PATH).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _), r in zip(rows, got):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (r.doc_id, r.n_tokens) == (doc_id, len(ids))
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
