"""Fast whole-text encoding with public tokenizers.

A tokenizer that drops white space gives the same ids for a text as for its
space-separated parts, so each distinct part of a batch is encoded once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct text parts whose ids a Python worker keeps; the store is emptied when it is full.
CACHED_PARTS = 1_000_000


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of a lower-casing BPE tokenizer that drops white space and marks word ends.

    The distinct words of a batch are encoded once, by their ranks with a zero
    byte as the end mark, and their ids then placed in bulk. Texts with special
    tokens, control characters that serve as marks here, or characters that
    Python's Unicode tables don't know yet are left to the tokenizers library.
    """

    PARTS = r"\x01|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x01]+"

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = byte_alphabet()
        ranks = {bytes(letters[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._parts = regex.compile(self.PARTS)
        self._encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._between = ranks[b"\x01\0"]

    def _distinct(self, words: list[str]) -> pa.ListArray:
        """The ids of each word; \\x01 is a token of its own and stands between them."""
        text = unicodedata.normalize("NFC", "\x01".join(words) + "\x01").replace("Σ", "σ").lower()  # lower() has two small forms of Σ
        ids = self._encoding.encode_to_numpy("\0".join(self._parts.findall(text)) + "\0").astype(np.uint32)
        marks = np.flatnonzero(ids == self._between)
        return pa.ListArray.from_arrays(pa.array(np.append(0, marks - np.arange(len(marks))), pa.int32()), pa.array(np.delete(ids, marks)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a NULL text has none."""
        texts = pc.fill_null(texts, "")
        apart = pc.match_substring_regex(texts, r"<\||[\x00\x01]")
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(apart, "", texts)))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        ids = self._distinct(distinct).take(coded.indices)
        ends = words.offsets.to_numpy()[1:]
        at = ids.offsets.to_numpy()[ends]
        found = np.split(ids.flatten().to_numpy(), at[:-1]) if len(at) else []

        library = set(np.flatnonzero(apart.to_numpy(zero_copy_only=False)))
        unknown = {c for c in set().union(*distinct) if c > "\x7f" and unicodedata.category(c) == "Cn"}
        if unknown:
            odd = np.array([not unknown.isdisjoint(w) for w in distinct])
            library |= set(np.searchsorted(ends, np.flatnonzero(odd[coded.indices.to_numpy()]), side="right"))
        for i in library:
            found[i] = np.array(self._library.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return found


class ByteEncoder:
    """Ids of a byte-level BPE tokenizer file, encoded by its ranks (merge order is id order)."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_alphabet()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), "<u4")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(path)


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per Python worker."""
    return ByteEncoder(path)
