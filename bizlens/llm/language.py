"""Language of documents by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.common import read, text_pieces
from bizlens.session import ship_to_executors

#: Label of texts without any letter.
UNDETERMINED = "und"
#: Units of the network in each direction, and bytes that it reads as one sequence.
UNITS, STEPS = 8, 64
#: The labelled sample that a network learns from: documents per language, and characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 400, 512
#: Sequences computed side by side; their states fit the processor's cache.
LANES = 2048
#: Letters, and a few numbers such as ² and ½, which has_letter leaves out.
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that belong to letters: ASCII letters and all of other scripts. Only these positions are pooled.
LETTER_BYTES = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Network:
    """Weights of both directions (first axis) and of the label at each position.

    ``inputs`` gives what a byte adds to the update gate, the reset gate and the candidate state,
    ``recurrent`` what the previous state adds.
    """

    labels: list[str]
    inputs: np.ndarray  # 2, 3 * units, 256
    recurrent: np.ndarray  # 2, 3 * units, units
    output: np.ndarray  # labels, 2 * units
    bias: np.ndarray  # labels, 1

    @classmethod
    def fresh(cls, labels: Sequence[str], units: int, rng: np.random.Generator) -> Network:
        def draw(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(list(labels), draw(0.3, 2, 3 * units, 256), draw(units ** -0.5, 2, 3 * units, units),
                   draw(0.3, len(labels), 2 * units), np.zeros((len(labels), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def position_sums(self, codes: np.ndarray) -> np.ndarray:
        """Sum of the label probabilities over the letter positions of each sequence: (labels, sequences).

        ``codes`` are bytes, one sequence per column.
        """
        steps, lanes = codes.shape
        units = self.recurrent.shape[2]
        forward = np.empty((steps, units, lanes), np.float32)
        total = np.zeros((len(self.labels), lanes), np.float32)
        letters = LETTER_BYTES[codes]
        for side in (0, 1):
            state = np.zeros((units, lanes), np.float32)
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                given = self.inputs[side].take(codes[t], axis=1)
                carried = self.recurrent[side] @ state
                given[: 2 * units] += carried[: 2 * units]
                gates = _sigmoid(given[: 2 * units])
                carried[2 * units:] *= gates[units:]
                new = given[2 * units:]
                new += carried[2 * units:]
                np.tanh(new, out=new)
                state -= new
                state *= gates[:units]
                state += new
                if side == 0:
                    forward[t] = state
                else:
                    p = self.output[:, :units] @ forward[t] + self.output[:, units:] @ state + self.bias
                    p -= p.max(axis=0)
                    np.exp(p, out=p)
                    p *= letters[t] / p.sum(axis=0)
                    total += p
        return total

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over letter positions and its gradient by backpropagation through time.

        ``truth`` has the label number of each column of ``codes``.
        """
        steps, lanes = codes.shape
        units = self.recurrent.shape[2]
        state = np.zeros((2, steps + 1, units, lanes), np.float32)  # before each step of a direction, and at its end
        kept = np.empty((2, steps, 4 * units, lanes), np.float32)  # update, reset, candidate, carried candidate part
        order = [range(steps), range(steps - 1, -1, -1)]
        for side in (0, 1):
            for k, t in enumerate(order[side]):
                given = self.inputs[side][:, codes[t]]
                carried = self.recurrent[side] @ state[side, k]
                gates = _sigmoid(given[: 2 * units] + carried[: 2 * units])
                new = np.tanh(given[2 * units:] + gates[units:] * carried[2 * units:])
                kept[side, k] = np.concatenate([gates, new, carried[2 * units:]])
                state[side, k + 1] = new + gates[:units] * (state[side, k] - new)
        both = np.concatenate([state[0, 1:], state[1, :0:-1]], axis=1)  # steps, 2 * units, lanes
        p = self.output @ both + self.bias
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weight = (LETTER_BYTES[codes] / max(1, LETTER_BYTES[codes].sum())).astype(np.float32)
        right = p[:, truth, np.arange(lanes)]
        loss = float(-(np.log(right + 1e-9) * weight).sum())
        p[:, truth, np.arange(lanes)] -= 1
        p *= weight[:, None, :]
        d_output = np.einsum("tlb,tub->lu", p, both, optimize=True)
        d_both = self.output.T @ p
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        for side in (0, 1):
            back = np.zeros((units, lanes), np.float32)
            d_given = np.empty((steps, 3 * units, lanes), np.float32)
            for k in range(steps - 1, -1, -1):
                t = order[side][k]
                back += d_both[t, side * units:(side + 1) * units]
                z, r, n, c = (kept[side, k, i * units:(i + 1) * units] for i in range(4))
                before = state[side, k]
                d_new = back * (1 - z) * (1 - n * n)
                d_gates = [back * (before - n) * z * (1 - z), d_new * c * r * (1 - r)]
                d_given[t] = np.concatenate([*d_gates, d_new])
                d_carried = np.concatenate([*d_gates, d_new * r])
                d_recurrent[side] += d_carried @ before.T
                back = back * z + self.recurrent[side].T @ d_carried
            flat = d_given.transpose(1, 0, 2).reshape(3 * units, -1)
            for row in range(3 * units):
                d_inputs[side, row] = np.bincount(codes.ravel(), weights=flat[row], minlength=256)
        return loss, [d_inputs, d_recurrent, d_output, p.sum(axis=(0, 2))[:, None]]


def sequences(texts: Sequence[str], steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The whole texts cut into sequences of ``steps`` bytes, zeros behind the last, and each one's text number."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    padded = b"".join(e + bytes(-len(e) % steps) for e in encoded)
    counts = [-(-len(e) // steps) for e in encoded]
    return np.frombuffer(padded, np.uint8).reshape(-1, steps), np.repeat(np.arange(len(texts)), counts)


def train(texts: Sequence[str], labels: Sequence[str], units: int = UNITS, rounds: int = 500, lanes: int = 128,
          rate: float = 0.02, seed: int = 0) -> Network:
    """Fit a network to labelled texts with Adam. Every round draws as many sequences from each language.

    Without labelled texts the network has no labels and determines nothing.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    net = Network.fresh(names, units, rng)
    codes, owner = sequences(texts)
    truth = np.searchsorted(names, np.asarray(labels, object)[owner].astype(str))
    of = [np.flatnonzero(truth == i) for i in range(len(names))]
    of = [x for x in of if len(x)]
    mean, square = [[np.zeros_like(w) for w in net.weights()] for _ in range(2)]
    for step in range(1, rounds + 1 if of else 0):
        drawn = np.concatenate([rng.choice(x, max(1, lanes // len(of))) for x in of])
        _, grads = net.gradients(np.ascontiguousarray(codes[drawn].T), truth[drawn])
        size = np.sqrt(sum(float((g * g).sum()) for g in grads))
        now = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
        for w, g, m, s in zip(net.weights(), grads, mean, square):
            g = g * min(1.0, 1.0 / (size + 1e-9))
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


def identify(net: Network, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each whole text: its label probabilities, averaged over all letter positions."""
    if not net.labels:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    texts = [t or "" for t in texts]
    codes, owner = sequences(texts)
    pooled = np.zeros((len(net.labels), len(texts)))
    for i in range(0, len(codes), LANES):
        part = net.position_sums(np.ascontiguousarray(codes[i:i + LANES].T))
        for row, sums in zip(pooled, part):
            row += np.bincount(owner[i:i + LANES], weights=sums, minlength=len(texts))
    total = pooled.sum(axis=0)
    known = np.array([has_letter(t) for t in texts], bool) & (total > 0)
    best = pooled.argmax(axis=0)
    score = np.where(known, pooled.max(axis=0) / np.where(known, total, 1), 0.0)
    return [net.labels[b] if k else UNDETERMINED for b, k in zip(best, known)], np.clip(score, 0, 1)


def learn(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> Network:
    """A network fitted to a bounded sample of ``docs``: for each ``lang``, a passage of ``per_language`` documents.

    Documents and passages are drawn by hash of the id, so reruns agree. Rows without text or lang are left out.
    """
    draw = F.xxhash64("doc_id", F.length("text"))
    first = F.pmod(draw, F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    sample = docs.where("lang is not null and text is not null").select(
        "lang", draw.alias("draw"), F.col("text").substr(first.cast("int"), F.lit(characters)).alias("text"))
    ranked = sample.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
    rows = ranked.where(F.col("n") <= per_language).orderBy("lang", "n").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def _labelled(docs: DataFrame, net: Network, text: str) -> DataFrame:
    """``docs`` with the struct ``_language`` of ``label`` and ``score``."""
    ship_to_executors(docs.sparkSession)

    @F.pandas_udf("label string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [identify(net, texts.iloc[piece].tolist()) for piece in text_pieces(texts)]
            yield pd.DataFrame({"label": [x for labels, _ in parts for x in labels], "score": np.concatenate([np.empty(0), *[s for _, s in parts]])})

    return docs.withColumn("_language", label(F.col(text).cast("string")))


def with_language(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``. Only the text is looked at, all of it.

    Null texts and texts without letters are ``und`` with score 0. Columns of those names are replaced.
    """
    return _labelled(docs, net, text).withColumns(
        {"lang_pred": F.col("_language.label"), "score": F.col("_language.score")}).drop("_language")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of them, by checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def in_known_language(docs: DataFrame, least_score: float = 0.35) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``lang`` names, by a network learned from them.

    Texts without letters go, and those for which no language reaches ``least_score``. Where no row names
    a language, every text with letters stays. All columns stay as they are.
    """
    net = learn(docs.where(~held_out()))
    if not net.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _labelled(docs, net, "text")
    return found.where((F.col("_language.label") != UNDETERMINED) & (F.col("_language.score") >= least_score)).drop("_language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw the held-out fifth."""
    docs = read(spark, tables_dir, "documents")
    net = learn(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
