"""Byte-level BPE as a streaming transducer with bounded lookahead.

Whether bytes at the end of a buffer belong to a token depends on what follows
them, but only up to a distance that the merge list fixes. The encoder computes
that distance, reads a long run of bytes through a window and emits a token as
soon as no later byte can change it, so memory doesn't grow with the run.
Decoding maps ids to bytes and feeds them to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from casewatch.llm.storage import corpus_table
from casewatch.llm.tokenizing import CACHED_PARTS, byte_alphabet, tokenizer_file

_NEVER = 1 << 60
_WIDE_SPACE = ("\x85\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
               "\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}")
_SPACE = "\t-\r " + _WIDE_SPACE
#: The pieces within which bytes merge: contractions, letters, digits, other signs, white space.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Parts that start with plain white space hold whole pieces, unless other white space is about.
_PART = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_RARE_SPACE = re.compile(f"[{_WIDE_SPACE}]")


class ByteBpe:
    """Encoder and decoder of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self._byte_ids = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self._rank: dict[tuple[int, int], int] = {}
        self._made: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._rank[vocab[left], vocab[right]] = rank
            self._made.append(vocab[left + right])
        self.lookahead = self._sufficient_lookahead()
        self.window = self.lookahead + 2 * max(map(len, self.bytes_of.values()))
        self._table = np.empty(max(self.bytes_of) + 1, object)
        for i, b in self.bytes_of.items():
            self._table[i] = b
        self._parts: dict[str, tuple[bytes, bytes]] = {}

    def _sufficient_lookahead(self) -> int:
        """Bytes after a token that can still decide whether it stands.

        A merge is undone only by an earlier merge that takes the right end of
        its right part. ``reach[t]``: how far behind ``t`` the merges seen so
        far that take ``t`` from the left can look.
        """
        reach: dict[int, int] = {}
        last: dict[int, int] = {}  # the right part of the merge that made a token
        for (left, right), rank in self._rank.items():
            far, part = 0, right
            while part is not None:
                far, part = max(far, reach.get(part, 0)), last.get(part)
            reach[left] = max(reach.get(left, 0), len(self.bytes_of[right]) + far)
            last.setdefault(self._made[rank], right)
        return max(reach.values(), default=0)

    def _merge(self, run: bytes) -> list[int]:
        """Merges all of ``run`` by rank, leftmost first."""
        ids, rank = [self._byte_ids[b] for b in run], self._rank
        ranks = [rank.get(p, _NEVER) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            i = ranks.index(best)
            ids[i:i + 2] = [self._made[best]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank.get((ids[i], ids[i + 1]), _NEVER)
            if i:
                ranks[i - 1] = rank.get((ids[i - 1], ids[i]), _NEVER)
        return ids

    def encode_run(self, run: bytes) -> Iterator[int]:
        """Ids of one piece, each emitted once no later byte can change it."""
        at = 0
        while len(run) - at > self.window:
            end = at + self.window - self.lookahead
            for i in self._merge(run[at:at + self.window]):
                if at + len(self.bytes_of[i]) > end:
                    break
                yield i
                at += len(self.bytes_of[i])
        yield from self._merge(run[at:])

    def _part_ids(self, part: str) -> list[int]:
        return [i for piece in PIECE.findall(part) for i in self.encode_run(piece.encode())]

    def encode(self, text: str) -> tuple[np.ndarray, bytes]:
        """The ids of a text, and the same as decimal text with a comma after each."""
        if len(self._parts) > CACHED_PARTS:
            self._parts.clear()
        ids, shown, known = [], [], self._parts
        for i, plain in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                found = [(np.uint32(self.special[plain]).tobytes(), b"%d," % self.special[plain])]
            else:
                found = []
                for part in [plain] if _RARE_SPACE.search(plain) else _PART.findall(plain):
                    if (hit := known.get(part)) is None:
                        own = self._part_ids(part)
                        hit = np.array(own, "<u4").tobytes(), b"".join(b"%d," % x for x in own)
                        if len(part) < 100:
                            known[part] = hit
                    found.append(hit)
            ids += [x[0] for x in found]
            shown += [x[1] for x in found]
        return np.frombuffer(b"".join(ids), "<u4"), b"".join(shown)

    def decode(self, ids: np.ndarray, step: int = 4096) -> Iterator[str]:
        """The text of ``ids`` in parts; bytes of an unfinished character wait for the next part."""
        text = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), step):
            yield text.decode(b"".join(self._table[ids[at:at + step]].tolist()))
        yield text.decode(b"", True)


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One coder per Python worker."""
    return ByteBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of ids, and digests of the ids and of the text decoded from them.

    NULL texts count as empty; repeated rows give repeated results.
    """

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(tokenizer)
        for batch in batches:
            n_tokens, of_ids, of_text = [], [], []
            for text in batch.column("text"):
                ids, shown = coder.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in coder.decode(ids):
                    decoded.update(part.encode())
                n_tokens.append(len(ids))
                of_ids.append(hashlib.sha256(shown[:-1]).hexdigest())
                of_text.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes and decodes every document with the 50k byte-level vocabulary."""
    return encode_and_decode(corpus_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
