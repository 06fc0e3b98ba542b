"""Identify the language of documents in two steps: the family first, then the language within it.

A text becomes the square roots of its letter-trigram counts, hashed to a fixed number of buckets
and scaled to length one. One linear support vector machine for each language family picks the
family. Within it, one machine for each pair of languages votes, so closely related languages are
separated by what tells those two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import Texts, fold_case, slices
from shoplens.session import data_path

UNKNOWN = "und"
TRAIN_DOCS = 500  # labelled documents learned from, for each language; 8 kB each on the driver
BUCKETS = 2_048
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True
_PIECE = 1 << 20


def trigram_features(texts: Texts) -> np.ndarray:
    """One row per text: roots of its trigram counts, of length one. Signs and digits read as spaces."""
    data = np.where(_LETTER[texts.data], fold_case(texts.data), 0x20).astype(np.uint32)
    out = np.zeros((texts.size, BUCKETS), np.float32)
    for i, (low, high) in enumerate(zip(texts.at[:-1].tolist(), texts.at[1:].tolist(), strict=True)):
        for at in range(low, high, _PIECE):
            part = data[at : min(at + _PIECE + 2, high)]
            code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:])[part[1:-1] != 0x20]
            out[i] += np.bincount((code * np.uint32(2654435761)) >> 21, minlength=BUCKETS)
    return np.sqrt(out) / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))


class Machine(NamedTuple):
    """A linear support vector machine: positive margins speak for its first class."""

    weights: np.ndarray
    bias: float


def fit_machine(rows: np.ndarray, first: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> Machine:
    """Least squared hinge loss by accelerated gradient steps, both classes weighted alike."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    y = np.where(first, 1.0, -1.0).astype(np.float32)
    share = np.where(first, 0.5 / max(first.sum(), 1), 0.5 / max((~first).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - (penalty * ahead - 2 * x.T @ (share * y * short)) / (4 + penalty)
        ahead, w = new + step / (step + 3) * (new - w), new
    return Machine(w[:-1], float(w[-1]))


class LanguageModel:
    """Machines for each family, and for each pair of languages within a family."""

    def __init__(self, rows: np.ndarray, langs: np.ndarray):
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        self.members: dict[str, list[str]] = {}
        for lang in sorted(set(langs.tolist())):
            self.members.setdefault(family_of.get(lang, lang), []).append(lang)
        families = np.array([family_of.get(lang, lang) for lang in langs.tolist()])
        self.family = {name: fit_machine(rows, families == name) for name in self.members} if len(self.members) > 1 else {}
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                both = (langs == a) | (langs == b)
                self.pairs[a, b] = fit_machine(rows[both], langs[both] == a)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty (0 to 1) of each row."""
        names = list(self.members)
        langs, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
        if not names:
            return langs, score
        margin = np.stack([rows @ self.family[n].weights + self.family[n].bias if self.family else np.full(len(rows), 9.0) for n in names], 1)
        chosen, sure = margin.argmax(1), 1 / (1 + np.exp(-4 * margin.max(1)))
        for k, name in enumerate(names):
            mine, members = np.flatnonzero(chosen == k), self.members[name]
            votes, least = np.zeros((len(mine), len(members))), np.full((len(mine), len(members)), 9.0)
            for a, b in combinations(range(len(members)), 2):
                machine = self.pairs[members[a], members[b]]
                m = rows[mine] @ machine.weights + machine.bias
                votes[:, a] += m > 0
                votes[:, b] += m <= 0
                least[:, a], least[:, b] = np.minimum(least[:, a], m), np.minimum(least[:, b], -m)
            best = (votes + 1e-3 * np.tanh(least)).argmax(1)  # equal votes: the clearer narrowest margin
            langs[mine] = np.array(members, object)[best]
            score[mine] = sure[mine] / (1 + np.exp(-4 * least[np.arange(len(mine)), best]))
        return langs, score


def fit_languages(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``train_docs`` different documents of each language.

    Documents are chosen by a hash of their text, and copies count once. Rows without text or lang are left out.
    """
    labelled = (labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
                .withColumn("key", F.xxhash64("text")))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).collect()  # one row for each language
    if not sizes:
        return LanguageModel(np.zeros((0, BUCKETS), np.float32), np.zeros(0, object))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, min(1.0, train_docs / max(r.texts, 1)))))
    chosen = (labelled.where(F.pmod("key", F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])
              .groupBy("lang", "key").agg(F.first("text").alias("text")).select("lang", "text"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                yield pa.RecordBatch.from_pydict({"lang": rows.column(0), "row": [x.tobytes() for x in trigram_features(texts)]})

    found = chosen.mapInArrow(featurize, "lang string, row binary").toArrow()
    rows = np.frombuffer(b"".join(found.column("row").to_pylist()), np.float32).reshape(-1, BUCKETS)
    return LanguageModel(rows, np.array(found.column("lang").to_pylist(), object))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and certainty of every whole text: ``und`` and 0 for null and for texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                langs, score = shared.value.predict(trigram_features(texts))
                plain = texts.count(_LETTER[texts.data] & (texts.data < 0x80))
                for i in np.flatnonzero(plain == 0).tolist():
                    if not any(map(str.isalpha, rows.column(1)[i].as_py() or "")):
                        langs[i], score[i] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(langs, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, PREDICTION_SCHEMA)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls into the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    model = fit_languages(docs.where(~held_out(4, 2)))
    return predict_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
