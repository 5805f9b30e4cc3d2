"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes from both sides, starting anew at every
word, and labels every byte with a language. A document's language follows from
the labels of all its bytes. As a word's labels don't depend on its
neighbours, each distinct word is read once per worker.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table

#: Labelled documents that the network is trained on, about; the languages share them evenly.
TRAINING_DOCUMENTS = 3000
#: Documents that each language gets at least, about, or all that it has.
LEAST_DOCUMENTS = 100
HIDDEN = 16
#: Longer words are read in parts of this many bytes.
PART = 32
CACHED_WORDS = 1_000_000
#: A letter and what follows of letters and the marks on them, such as vowel signs.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """The network: two gated recurrent layers over bytes, one per direction, and a softmax at every byte."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        new = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"out": new(2 * hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in ("right", "left"):
            self.weights |= {f"in_{way}": new(256, 3 * hidden), f"own_{way}": new(hidden, 3 * hidden)}

    def _read(self, data: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each byte column of ``data`` (words, bytes), and what the way back needs."""
        n, length, h = *data.shape, self.hidden
        state, states, steps = np.zeros((n, h), np.float32), np.empty((length, n, h), np.float32), []
        for t in range(length):
            given, own = self.weights[f"in_{way}"][data[:, t]], state @ self.weights[f"own_{way}"]
            gates = _sigmoid(given[:, :2 * h] + own[:, :2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * own[:, 2 * h:])
            steps.append((state, keep, reset, new, own[:, 2 * h:]))
            state = new + keep * (state - new)
            states[t] = state
        return states, steps

    def _learn(self, data: np.ndarray, way: str, steps: list, wanted: np.ndarray, slopes: dict) -> None:
        """Backpropagation through time: adds the slopes of one direction, given those of its states."""
        h, own = self.hidden, self.weights[f"own_{way}"]
        back = np.zeros_like(wanted[0])
        for t in range(len(steps) - 1, -1, -1):
            state, keep, reset, new, part = steps[t]
            back = back + wanted[t]
            d_new = back * (1 - keep) * (1 - new**2)
            d_keep = back * (state - new) * keep * (1 - keep)
            d_reset = d_new * part * reset * (1 - reset)
            d_own = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            np.add.at(slopes[f"in_{way}"], data[:, t], np.concatenate([d_keep, d_reset, d_new], 1))
            slopes[f"own_{way}"] += state.T @ d_own
            back = back * keep + d_own @ own.T

    def log_probabilities(self, data: np.ndarray) -> np.ndarray:
        """(bytes, words, languages) for words of one length."""
        right, left = self._read(data, "right")[0], self._read(data[:, ::-1], "left")[0][::-1]
        scores = np.concatenate([right, left], 2) @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(2, keepdims=True))

    def slopes(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes and its slope for every weight."""
        (right, steps), (left, back_steps) = self._read(data, "right"), self._read(data[:, ::-1], "left")
        both = np.concatenate([right, left[::-1]], 2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        p = np.exp(scores)
        p /= p.sum(2, keepdims=True)
        rows = np.arange(len(labels))
        loss = -np.log(p[:, rows, labels] + 1e-12).mean()
        p[:, rows, labels] -= 1
        p /= p.shape[0] * p.shape[1]
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        out["out"], out["bias"] = np.einsum("tnh,tnl->hl", both, p), p.sum((0, 1))
        down = p @ self.weights["out"].T
        self._learn(data, "right", steps, down[:, :, :self.hidden], out)
        self._learn(data[:, ::-1], "left", back_steps, down[::-1, :, self.hidden:], out)
        return float(loss), out

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 512, rate: float = 0.01) -> None:
        """Adam over batches of words of one length, drawn in proportion to the words of that length."""
        rng, by_length = np.random.default_rng(1), defaultdict(list)
        for i, w in enumerate(words):
            by_length[len(w)].append(i)
        lengths = sorted(by_length)
        data = {n: (np.frombuffer(b"".join(words[i] for i in by_length[n]), np.uint8).reshape(-1, n), labels[by_length[n]]) for n in lengths}
        share = np.array([len(by_length[n]) * n for n in lengths], float)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some, own = data[lengths[rng.choice(len(lengths), p=share / share.sum())]]
            pick = rng.integers(0, len(own), batch)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, slope in self.slopes(some[pick], own[pick])[1].items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                self.weights[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)


class Reader:
    """Pools a tagger's labels over whole texts, with the words that it has read."""

    def __init__(self, tagger: ByteTagger):
        self.tagger, self._rows, self._sums = tagger, {}, np.zeros((1024, len(tagger.languages) + 1), np.float32)

    def _add(self, words: list[str]) -> None:
        """Stores each word's summed log-probabilities and its number of bytes."""
        first = len(self._rows)
        self._rows.update((w, first + i) for i, w in enumerate(words))
        while len(self._rows) > len(self._sums):
            self._sums = np.concatenate([self._sums, np.zeros_like(self._sums)])
        self._sums[first:len(self._rows)] = 0
        parts = defaultdict(list)
        for i, w in enumerate(words, first):
            data = w.encode()
            for at in range(0, len(data), PART):
                parts[len(data[at:at + PART])].append((i, data[at:at + PART]))
        for n, own in parts.items():
            for at in range(0, len(own), 4096):
                rows, data = zip(*own[at:at + 4096])
                found = self.tagger.log_probabilities(np.frombuffer(b"".join(data), np.uint8).reshape(-1, n)).sum(0)
                np.add.at(self._sums, np.array(rows), np.concatenate([found, np.full((len(rows), 1), n, np.float32)], 1))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, its share of the pooled probability) of each text; ``und`` and 0 without letters."""
        if len(self._rows) > CACHED_WORDS:
            self._rows.clear()
        split = [_WORD.findall((t or "").lower()) for t in texts]
        self._add(list({w for ws in split for w in ws}.difference(self._rows)))
        out = []
        for ws in split:
            if not ws:
                out.append(("und", 0.0))
                continue
            total = self._sums[[self._rows[w] for w in ws]].sum(0, dtype=np.float64)
            mean = np.exp(total[:-1] / total[-1])
            out.append((self.tagger.languages[int(mean.argmax())], float(mean.max() / mean.sum())))
        return out


def train_tagger(rows: list[tuple[str, str]], words_each: int = 60_000) -> ByteTagger | None:
    """A tagger for the languages of ``rows`` (text, language); None without any words."""
    rng, by_language = np.random.default_rng(2), defaultdict(list)
    for text, language in rows:
        by_language[language] += [w.encode()[:PART] for w in _WORD.findall(text.lower())]
    languages = sorted(k for k, ws in by_language.items() if ws)
    if not languages:
        return None
    drawn = [[by_language[k][i] for i in rng.integers(0, len(by_language[k]), words_each)] for k in languages]
    tagger = ByteTagger(languages)
    tagger.train([w for ws in drawn for w in ws], np.repeat(np.arange(len(languages)), words_each))
    return tagger


def identify(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """``docs`` (doc_id, text) with lang_pred and score. Without a tagger every text is ``und``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(tagger) if tagger else None
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 512):
                texts = batch.column("text").slice(at, 512).to_pylist()
                found += reader.predict(texts) if reader else [("und", 0.0)] * len(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, lang_pred string, score double")


def held_out():
    """Whether a document is kept from training: a quarter of them, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(known: DataFrame) -> DataFrame:
    """Different texts of every language in ``known`` (text, lang): about as many of each, or all if there are fewer.

    A hash of the text decides, so copies neither crowd out other texts nor add to the rows.
    """
    texts = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()
    if not texts:
        return known.select("text", "lang")
    each = max(LEAST_DOCUMENTS, TRAINING_DOCUMENTS // len(texts))
    below = F.create_map(*[F.lit(x) for r in texts for x in (r.lang, int(min(1.0, each / max(1, r.n)) * (1 << 30)))])
    return known.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < below[F.col("lang")]).select("text", "lang").distinct()


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from a network trained on three quarters of them."""
    docs = corpus_table(spark, source_dir, "documents")
    known = docs.where(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
    sample = sorted(tuple(r) for r in training_rows(known).collect())
    found = identify(docs, train_tagger(sample))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
