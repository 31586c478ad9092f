"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters. A
multinomial logistic regression learns them by follow-the-regularised-leader
steps with an elastic-net penalty, which leaves most weights at zero. One
temperature, fitted on texts held back from the training, turns its outputs
into probabilities that can be trusted.

Document frequencies count all labelled texts. The weights are fitted on about
``per_language`` texts of each language, a fixed sample, so that the training
set stays small at any size of the corpus.

The answer is ``und`` with score 0 for a text that is null or has no letter,
and for every text if no row is labelled. Equal texts get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backcast.llm.shingles import mixed

FEATURES = 1 << 16
LONGEST_GRAM = 3
UNKNOWN = "und"
#: Texts of each language, about, that the weights are fitted on.
PER_LANGUAGE = 800


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a whole text and how often each occurs."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    counts, hashes = np.zeros(FEATURES, np.int64), np.zeros(len(codes), np.uint64)
    for n in range(min(LONGEST_GRAM, len(codes))):
        hashes = mixed(hashes[:len(codes) - n] + codes[n:])
        counts += np.bincount((hashes >> np.uint64(48)).astype(np.int64), minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, counts[features]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        features, counts = grams(text)
        values = (1 + np.log(counts)) * self.idf[features]
        return features, values / max(np.linalg.norm(values), 1e-12)

    def probabilities(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(values @ self.weights[features] / self.temperature)


def softmax(outputs: np.ndarray) -> np.ndarray:
    powers = np.exp(outputs - outputs.max())
    return powers / powers.sum()


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many have each feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[grams(text.as_py())[0]] += 1
                total[FEATURES] += 1
        seen = np.flatnonzero(total)
        yield pa.record_batch({"feature": pa.array(seen, pa.int64()), "texts": pa.array(total[seen], pa.int64())})

    found = np.zeros(FEATURES + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "feature bigint, texts bigint").groupBy("feature").agg(F.sum("texts")).collect():
        found[row[0]] = row[1]  # at most FEATURES + 1 rows
    return int(found[FEATURES]), found[:FEATURES]


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], model: LanguageModel, passes: int = 3,
        rate: float = 0.5, l1: float = 0.02, l2: float = 0.001) -> None:
    """Follow the regularised leader over the examples, writing the model's weights."""
    drift, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(examples)):
            features, values, language = examples[i]
            weights, seen = model.weights[features], squares[features]
            error = softmax(values @ weights)
            error[language] -= 1
            gradient = np.outer(values, error)
            after = seen + gradient**2
            pull = drift[features] + gradient - (np.sqrt(after) - np.sqrt(seen)) / rate * weights
            drift[features], squares[features] = pull, after
            kept = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)
            model.weights[features] = -kept / ((1 + np.sqrt(after)) / rate + l2)


def calibrate(examples: list[tuple[np.ndarray, np.ndarray, int]], model: LanguageModel) -> None:
    """Choose the temperature under which the examples' languages are most likely."""
    outputs = [(values @ model.weights[features], language) for features, values, language in examples]
    loss = lambda t: -sum(np.log(max(softmax(out / t)[language], 1e-12)) for out, language in outputs)
    model.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss)) if outputs else 1.0


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages in ``lang``, from the rows that have both text and lang; none if there are no such rows."""
    texts = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    total, with_feature = document_frequencies(texts)
    languages = sorted(counts)
    model = LanguageModel(languages, np.log((1 + total) / (1 + with_feature)) + 1, np.zeros((FEATURES, len(languages))))
    sample = texts.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in counts.items()}, seed=1)
    vectors = sample.select("lang", _vector(F.col("text"), model).alias("v")).select("lang", "v.*").toArrow()
    # The examples are views of the collected table, without copies.
    examples = sorted(((f.values.to_numpy(), v.values.to_numpy(), languages.index(lang.as_py())) for lang, f, v in zip(*vectors.columns)),
                      key=lambda e: (e[2], len(e[0]), e[1].sum()))  # the same order whichever task came first
    held_back = examples[::5]
    fit([e for i, e in enumerate(examples) if i % 5] or examples, model)
    calibrate(held_back, model)
    return model


def _vector(text: Column, model: LanguageModel) -> Column:
    def vectors(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(("features", "tfidf"), model.vector(text.as_py()))) for text in texts]
        return pa.array(rows, pa.struct([("features", pa.list_(pa.int64())), ("tfidf", pa.list_(pa.float64()))]))

    return F.arrow_udf(vectors, "features array<bigint>, tfidf array<double>")(text)


def predict(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score``, the probability that the text is in that language."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    def best(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = {"lang": UNKNOWN, "score": 0.0}
            if text.is_valid and any(map(str.isalpha, text.as_py())):
                odds = model.probabilities(*model.vector(text.as_py()))
                found = {"lang": model.languages[int(odds.argmax())], "score": float(odds.max())}
            rows.append(found)
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(best, "lang string, score double")(text)
