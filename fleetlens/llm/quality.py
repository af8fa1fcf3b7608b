"""Document quality from a text classifier and the record of the site it comes from.

The classifier's evidence about one document is combined with what is known of
its host and of its section there. A site with few documents says little, so its
posterior shrinks towards its host's, and a host's towards the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import Words, word_batches

#: The classifier is fitted on at most so many labelled documents.
TRAINING_DOCUMENTS = 4000
#: A document is rejected if it is more likely bad than good.
REJECT_BELOW = 0.5
_WORD_FEATURES = 4096
#: So many texts have their features in memory at once; a text has some 4,500 numbers.
_TEXTS_AT_ONCE = 256
#: So many words count by their presence alone, each found in at least so many bad documents.
_TELLING_WORDS, _LEAST_BAD = 128, 3
#: A posterior's weight against one document, in documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 10_000.0


def _makeup(words: Words) -> np.ndarray:
    """Per text the square roots of the shares of its bytes, of its hashed words, and of words that repeat the last."""
    texts = len(words.bounds) - 1
    sizes, counts = np.diff(words.texts), np.diff(words.bounds)
    letters = np.bincount(np.repeat(np.arange(texts), sizes) * 256 + words.data, minlength=texts * 256)
    owner = np.repeat(np.arange(texts), counts)
    slot = (words.hashes >> np.uint64(52)).astype(np.int64)
    bag = np.bincount(owner * _WORD_FEATURES + slot, minlength=texts * _WORD_FEATURES)
    again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeated = np.bincount(owner[1:][again], minlength=texts)
    total = np.maximum(counts, 1)[:, None]
    parts = [
        letters.reshape(texts, 256) / np.maximum(sizes, 1)[:, None],
        bag.reshape(texts, _WORD_FEATURES) / total,
        repeated[:, None] / total,
    ]
    return np.sqrt(np.concatenate(parts, axis=1)).astype(np.float32)


def _presence(words: Words, telling: np.ndarray) -> np.ndarray:
    """Which of the ``telling`` words (sorted hashes) each text has, however long it is."""
    texts = len(words.bounds) - 1
    has = np.zeros((texts, len(telling)), np.float32)
    if len(telling):
        place = np.minimum(np.searchsorted(telling, words.hashes), len(telling) - 1)
        found = telling[place] == words.hashes
        has[np.repeat(np.arange(texts), np.diff(words.bounds))[found], place[found]] = 1
    return has


def features(column: pa.Array, telling: np.ndarray) -> Iterator[np.ndarray]:
    """Features of all whole texts of a column, some texts at a time."""
    for at in range(0, len(column), _TEXTS_AT_ONCE):
        part = column.slice(at, _TEXTS_AT_ONCE)
        for spaced, plain in zip(word_batches(part, "spaced_lower"), word_batches(part, "alnum_lower"), strict=True):
            yield np.concatenate([_makeup(spaced), _presence(plain, telling)], axis=1)


def telling_words(column: pa.Array, good: np.ndarray) -> np.ndarray:
    """Hashes of the words whose mere presence speaks most against a document.

    A single insult hardly changes the make-up of a long text. Words are ranked by
    the bad documents that have them, times the log of how much commoner they are there.
    """
    owned = [
        np.unique(words.hashes[first:last])
        for words in word_batches(column, "alnum_lower")
        for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True)
    ]
    known, place = np.unique(np.concatenate(owned), return_inverse=True)
    outcome = np.repeat(good, [len(own) for own in owned])
    in_good, in_bad = (np.bincount(place[outcome == side], minlength=len(known)) for side in (True, False))
    odds = np.log((in_bad + 0.5) / ((~good).sum() + 1)) - np.log((in_good + 0.5) / (good.sum() + 1))
    rank = np.where(in_bad >= _LEAST_BAD, in_bad * odds, 0)
    best = np.argsort(-rank, kind="stable")[:_TELLING_WORDS]
    return np.sort(known[best[rank[best] > 0]])


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression; the last weight is the constant."""

    telling: np.ndarray
    weights: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Log odds that each text is good, both outcomes being as likely beforehand."""
        scores = [rows @ self.weights[:-1] + self.weights[-1] for rows in features(column, self.telling)]
        return np.clip(np.concatenate(scores), -12, 12).astype(float) if scores else np.zeros(0)


def fit(texts: list[str], good: list[bool], rounds: int = 300) -> TextClassifier:
    """Fit a classifier in which both outcomes weigh the same."""
    column, target = pa.array(texts, pa.string()), np.array(good, bool)
    telling = telling_words(column, target)
    # Filled part by part, as the table of all features is the largest thing here.
    rows = np.ones((len(column), 256 + _WORD_FEATURES + 1 + len(telling) + 1), np.float32)
    done = 0
    for part in features(column, telling):
        rows[done : done + len(part), :-1] = part
        done += len(part)
    share = np.where(target, 0.5 / max(1, target.sum()), 0.5 / max(1, (~target).sum())).astype(np.float32)
    weights, speed, scale = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for turn in range(1, rounds + 1):
        slope = rows.T @ (share * (1 / (1 + np.exp(-rows @ weights)) - target)) + 1e-5 * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights = weights - 0.1 * (speed / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return TextClassifier(telling, weights.astype(np.float32))


def _training(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[bool]]:
    known = labels.where(F.col("good").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "good")
    total = known.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, TRAINING_DOCUMENTS / max(1, total))))
    chosen = known.where(draw).limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = rows.select("text", "good").limit(TRAINING_DOCUMENTS).collect()
    return [r.text for r in found], [r.good for r in found]


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def _strength(groups: DataFrame, mean: Column, parents: int) -> float:
    """Weight of the prior ``mean`` for a group, in documents, by the method of moments.

    The means of ``groups`` vary by chance and by their own nature; ``parents`` of them are spent on the prior means.
    """
    row = groups.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2).alias("spread"),
        F.avg(mean * (1 - mean)).alias("noise"),
        F.count(F.lit(1)).alias("groups"),
    ).first()
    noise = row.noise or 0.0
    between = ((row.spread or 0.0) - (row.groups - parents) * noise) / max(1, row.n or 0)
    return min(_MOST_STRENGTH, max(_LEAST_STRENGTH, noise / between - 1)) if between > 0 else _MOST_STRENGTH


def score_documents(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", key: str = "doc_id"
) -> DataFrame:
    """The chance that each document is good.

    ``docs`` has ``doc_id``, ``text`` and the columns that ``host`` and ``path`` name;
    ``labels`` has ``doc_id`` and the boolean ``good``. Returns the column ``key``,
    ``text_score`` (from the text alone), ``host_good`` and ``path_good`` (shrunken
    shares of good documents), ``score`` and ``accepted``, one row per input row. Null
    hosts and paths are groups of their own; null and empty texts are scored as
    such. Without labels of both outcomes nothing is known and all are accepted.
    """
    texts, good = _training(docs, labels)
    informed = len(set(good)) == 2
    classifier = docs.sparkSession.sparkContext.broadcast(fit(texts, good) if informed else None)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = classifier.value.evidence(batch.column("text")) if informed else np.zeros(batch.num_rows)
            yield batch.drop_columns(["text"]).append_column("evidence", pa.array(evidence))

    kind = docs.schema[key].dataType.simpleString()
    wanted = docs.select(key, F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), "text")
    scratch = Scratch(docs.sparkSession, "quality")
    judged = scratch.keep(
        wanted.mapInArrow(judge, f"{key} {kind}, host string, path string, evidence double"), "evidence"
    )
    base = min(0.99, max(0.01, sum(good) / len(good))) if informed else 0.99
    chance = 1 / (1 + F.exp(-(F.col("evidence") + F.lit(math.log(base / (1 - base))))))
    paths = scratch.keep(
        judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good")), "paths"
    )
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("hosts")).first()
    mean = min(0.99, max(0.01, whole.good / whole.n)) if whole.n else base
    above = _strength(hosts, F.lit(mean), 1)
    known = hosts.select(F.col("host").alias("h"), ((F.col("good") + above * mean) / (F.col("n") + above)).alias("host_good"))
    within = scratch.keep(paths.join(known, F.col("host").eqNullSafe(F.col("h"))), "within")
    inner = _strength(within, F.col("host_good"), whole.hosts)
    sites = scratch.keep(
        within.select(
            "h", F.col("path").alias("p"), "host_good", ((F.col("good") + inner * F.col("host_good")) / (F.col("n") + inner)).alias("path_good")
        ),
        "sites",
    )
    placed = judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("path_good")))))
    return placed.select(
        key, chance.alias("text_score"), "host_good", "path_good", score.alias("score")
    ).withColumn("accepted", (F.col("score") >= REJECT_BELOW) | F.lit(not informed))
