"""Toxicity of texts by two Kneser-Ney models, of toxic and of ordinary writing.

Both models are learned from labelled documents and say how likely an expression
is in their kind of writing: by how many different expressions it follows there,
less a discount.  What the discount frees follows the expression's stem, which
inflected and compound forms share, and then counts that both models share: of
the kinds of writing that use an expression at all.  So a rare expression says
little, and one that no labelled text holds nothing.  A text is judged by how much
likelier toxic writing makes it, per expression: overall, and in its worst few
expressions in a row.

An expression is a whole word.  Runs of letters that are longer than most words,
or written without spaces, are read as overlapping pieces instead, so that what
stands anywhere in them counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import durable, unit_hash

LONGEST_WORD, PASSAGE_WORDS = 20, 4
MARKS = "\u0300-\u036f\u0591-\u05bd\u064b-\u065f\u0900-\u0963\u0971-\u0dff"  # vowel signs and accents belong to their word
SYLLABLES = "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u1049\u1050-\u109f\u1780-\u17d3"  # Thai, Lao, Burmese, Khmer
IDEOGRAPHS = "\u3005\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
RUNS = re.compile(rf"[\w{MARKS}{SYLLABLES}]+")
SCRIPTS = re.compile(rf"([{IDEOGRAPHS}]+)|([{SYLLABLES}]+)|[^{IDEOGRAPHS}{SYLLABLES}]+")
IDEOGRAPH = re.compile(f"[{IDEOGRAPHS}]")
MOST_LABELLED, MOST_BYTES = 20_000, 128 << 20


def expressions(text: str) -> list[str]:
    """The words of a text in order, and the pieces of its long and unspaced runs."""
    found = []
    for run in RUNS.findall(text.lower()):
        if len(run) <= LONGEST_WORD and run.isascii():
            found.append(run)
        else:
            found.extend(_pieces(run) if len(run) <= 4 * LONGEST_WORD else _pieces.__wrapped__(run))
    return found


@lru_cache(1 << 16)
def _pieces(run: str) -> tuple[str, ...]:
    """Every stem that a run holds begins one of its pieces."""
    out = []
    for part in SCRIPTS.finditer(run):
        letters = part[0]
        if not part[1] and not part[2] and len(letters) <= LONGEST_WORD:
            out.append(letters)
            continue
        width, stem = (3, 2) if part[1] else (6, 4)
        out += [letters[i : i + width] for i in range(max(1, len(letters) - stem + 1))]
    return tuple(out)


def stem(expression: str) -> str:
    return expression[: 2 if expression[0] > "\u3000" and IDEOGRAPH.match(expression) else 4]


@dataclass(frozen=True)
class Model:
    """Two language models side by side: ``chances`` has a row each for ordinary and for toxic writing.

    ``places`` gives the column of every expression, and of every stem behind a
    ``\\0``.  Column 0 stands for all else, which both find equally likely.
    """

    places: dict[str, int] = field(default_factory=dict)
    chances: np.ndarray = field(default_factory=lambda: np.ones((2, 1)))
    weights: tuple[float, float, float] = (1.0, 1.0, -1.0)

    def place(self, expression: str) -> int:
        """An expression that no labelled text holds is read as its stem."""
        found = self.places.get(expression)
        return self.places.get("\0" + stem(expression), 0) if found is None else found

    def log_likelihoods(self, text: str | None) -> np.ndarray:
        """Of every expression of the text, in ordinary and in toxic writing."""
        words = expressions(text or "")
        return np.log(self.chances[:, np.fromiter(map(self.place, words), np.int64, len(words))])

    def features(self, text: str | None) -> tuple[float, float]:
        """How much likelier toxic writing is, per expression: of the text, and of its worst passage."""
        ordinary, toxic = self.log_likelihoods(text)
        if not len(toxic):
            return 0.0, 0.0
        sums = np.append(0, np.cumsum(toxic - ordinary))
        width = min(PASSAGE_WORDS, len(toxic))
        return sums[-1] / len(toxic), (sums[width:] - sums[:-width]).max() / PASSAGE_WORDS

    def score(self, text: str | None) -> float:
        a, b = self.features(text)
        w = self.weights
        return float(1 / (1 + np.exp(-np.clip(w[0] * a + w[1] * b + w[2], -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, most_bytes: int = MOST_BYTES) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    About ``most`` labelled documents are used, or fewer if their whole texts
    would pass about ``most_bytes``, drawn by a hash of their id.  So the model
    and what reaches the driver are bounded.  Three quarters teach the language
    models; the rest weigh the two features by logistic regression.
    Labels other than 0 and 1 and null ids or texts are left out, and an id
    with several labels has the highest.  Repeated rows teach the models nothing
    more; in the regression each of them counts.  Without both classes, as in
    empty tables, all texts score alike and below one half.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    drawn = unit_hash("doc_id")
    sample = known.where(drawn < share).select(
        F.col("doc_id").alias("_id"), "toxic", drawn.alias("drawn"), (unit_hash("doc_id", F.lit("part")) < 0.25).alias("weighs")
    )
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    texts = durable(texts.select("text", "toxic", "drawn", "weighs"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.where(F.col("drawn") < share * min(1.0, most_bytes / max(1, size)))
    model = _kneser_ney(_follows(texts.where("not weighs")).toPandas())
    if not model.places:
        return model

    @F.pandas_udf("struct<a:double,b:double>")
    def features(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.features(t) for t in text], columns=["a", "b"])

    seen = texts.where("weighs").select(features("text").alias("f"), "toxic").select("f.a", "f.b", "toxic").toPandas()
    return replace(model, weights=_weights(seen[["a", "b"]].to_numpy(np.float64), seen["toxic"].to_numpy(np.float64)))


def _follows(texts: DataFrame) -> DataFrame:
    """How many different expressions each one follows, in ordinary (``n0``) and in toxic texts (``n1``)."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = set(), set()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = expressions(text)
                held[toxic].update(zip(["", *words], words))
            both = list(held[0] | held[1])
            yield pa.RecordBatch.from_arrays([
                *[pa.array([pair[i] for pair in both], pa.string()) for i in (0, 1)],
                *[pa.array([pair in h for pair in both], pa.bool_()) for h in held],
            ], ["before", "expression", "in0", "in1"])

    found = texts.select("text", "toxic").mapInArrow(pairs, "before string, expression string, in0 boolean, in1 boolean")
    found = found.groupBy("before", "expression").agg(F.max("in0").alias("in0"), F.max("in1").alias("in1"))
    return found.groupBy("expression").agg(F.count_if("in0").alias("n0"), F.count_if("in1").alias("n1"))


def _kneser_ney(follows: pd.DataFrame) -> Model:
    words, counts = follows["expression"], follows[["n0", "n1"]].to_numpy(np.float64).T
    if not counts.any(axis=1).all():
        return Model()
    of, stems = pd.factorize(words.map(stem))
    by_stem = np.stack([np.bincount(of, n) for n in counts])
    used, stem_used = (counts > 0).sum(axis=0), (by_stem > 0).sum(axis=0)
    stem_chances = _discounted(by_stem, stem_used / stem_used.sum())
    chances = _discounted(counts, stem_chances[:, of] * used / np.bincount(of, used)[of])
    names = [*words, *("\0" + s for s in stems)]
    return Model({name: place for place, name in enumerate(names, 1)}, np.column_stack([np.ones(2), chances, stem_chances]))


def _discount(counts: np.ndarray) -> float:
    """The usual estimate, from how many counts are one and two."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _discounted(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Each model's chances by its counts, with what the discount frees dealt by the chances ``below``."""
    discount = np.array([[_discount(c)] for c in counts])
    freed = discount * (counts > 0).sum(axis=1, keepdims=True)
    return (np.maximum(counts - discount, 0) + freed * below) / counts.sum(axis=1, keepdims=True)


def _weights(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, held back slightly."""
    if not len(x):
        return Model.weights
    scale = np.append(x.std(axis=0) + 1e-9, 1)
    x, w = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(3)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (y - p) - 0.01 * w)
    return tuple((w / scale).tolist())


def toxicity(model: Model, docs: DataFrame, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; null and empty texts have one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(F.col(text))


def without_toxic(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """The documents that score below one half; same columns."""
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    kept = scored.withColumn("score", toxicity(fit(docs, labels, most), docs)).where("score < 0.5")
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
