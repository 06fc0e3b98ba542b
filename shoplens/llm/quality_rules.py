"""Reject low-quality documents with a cascade of rules, cheapest rejections first.

Each rule looks at one signal of the text, and a document goes with the first rule that it fails.
A bounded sample tells what each rule costs and how many documents it rejects. The rules then run
in descending order of rejections per second, each only on the documents that are left.

The order changes the work, never the verdict: a document is kept when it fails no rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import IS_SPACE, Texts, hash_spans, mix, slices
from shoplens.session import data_path

SAMPLE_DOCS = 2_000  # documents that the order of the rules is estimated on
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Signals(Texts):
    """Counts per text of one slice, each computed when a rule first asks for it."""

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.words()

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._spans[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that don't continue a character."""
        return self.count(~IS_SPACE[self.data] & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL[self.data])

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.count((self.data >= 65) & (self.data <= 90))

    @cached_property
    def n_small(self) -> np.ndarray:
        return self.count((self.data >= 97) & (self.data <= 122))

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Of each line with a word: its text's index and its hash."""
        starts, ends = self.spans(self.data != 10)
        word_at = self._spans[0]
        full = np.searchsorted(word_at, ends) > np.searchsorted(word_at, starts)
        starts, ends = starts[full], ends[full]
        return np.searchsorted(self.at, starts, "right") - 1, hash_spans(self.data, starts, ends)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=self.size)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        owner, key = self._lines
        distinct = np.unique(mix(owner.astype(np.uint64)) ^ key, return_index=True)[1]
        return self.n_lines - np.bincount(owner[distinct], minlength=self.size)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in runs of three words that their text has at least twice."""
        starts, ends, first = self._spans
        word = hash_spans(self.data, starts, ends)
        owner = np.repeat(np.arange(self.size), self.n_words)
        if len(word) < 3:
            return np.zeros(self.size, np.int64)
        run = mix(word[:-2] * np.uint64(0x9FB21C651E98DF25) + word[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + word[2:]
        run = np.flatnonzero(owner[:-2] == owner[2:]), run
        key = mix(run[1][run[0]] + mix(owner[run[0]].astype(np.uint64)))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        covered = np.zeros(len(word), bool)
        for k in range(3):
            covered[run[0][again] + k] = True
        return np.bincount(owner[covered], minlength=self.size)


class Rule(NamedTuple):
    name: str
    fails: Callable[[Signals], np.ndarray]


BASE_RULES = (
    Rule("few_words", lambda s: s.n_words < 50),
    Rule("repeated_words", lambda s: 100 * s.n_repeat_words > 50 * s.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda s: 10 * s.n_symbols > 2 * s.n_words),
    Rule("repeated_lines", lambda s: 2 * s.n_dup_lines > s.n_lines),
    Rule("long_words", lambda s: s.word_chars > 20 * s.n_words),
    # Text in a script without A to Z can have a few capitals and no small letters.
    Rule("capitals", lambda s: (s.n_capitals > s.n_small) & (3 * s.n_capitals > s.word_chars)),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """The rules by descending rejections per second on a sample of about ``sample_docs`` documents."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in slices(batch):
                for k, rule in enumerate(rules):
                    began = time.process_time()
                    failed = int(rule.fails(Signals(rows.column(0).fill_null(""))).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [k], "seconds": [time.process_time() - began], "failed": [failed]})

    share = min(1.0, sample_docs / max(docs.count(), 1))
    found = (docs.select(F.col("text").cast("string")).sample(share, seed=1)
             .mapInArrow(measure, "rule long, seconds double, failed long")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("failed")).collect())  # one row for each rule
    worth = {k: failed / max(seconds, 1e-6) for k, seconds, failed in found}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-worth.get(k, 0), k))]


def first_failures(docs: DataFrame, rules: list[Rule], counts: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``failed_rule``: the first of ``rules`` that the text fails, else null.

    A null text counts as empty. With ``counts``, the signals in ``COUNTS`` are added for every
    document, those that a rule has rejected early included. Columns of ``docs`` with the name of
    an added column are replaced; repeated rows each get their verdict.
    """
    added = ["failed_rule", *(COUNTS if counts else ())]
    kept = docs.drop(*added)
    text_at = kept.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in slices(batch, "text"):
                texts = rows.column(text_at).fill_null("")
                verdict = np.full(rows.num_rows, -1)
                left, signals = np.arange(rows.num_rows), Signals(texts)
                for k, rule in enumerate(rules):
                    failed = rule.fails(signals)
                    if failed.any():
                        verdict[left[failed]] = k
                        left = left[~failed]
                        signals = Signals(texts.take(pa.array(left)))
                names = pa.array([rule.name for rule in rules], pa.string())
                columns = [*rows.columns, names.take(pa.array(verdict, mask=verdict < 0))]
                if counts:
                    signals = Signals(texts)
                    columns += [pa.array(getattr(signals, name).astype(np.int64)) for name in COUNTS]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, *added])

    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in kept.dtypes), "failed_rule string",
                        *(f"{c} long" for c in added[1:])])
    return kept.mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that fail no rule, with their columns as they are."""
    return first_failures(docs, order_rules(docs, rules)).where("failed_rule IS NULL").select(*docs.columns)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and word, symbol and repetition counts of every document."""
    docs = spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text")
    found = first_failures(docs, order_rules(docs), counts=True)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *COUNTS, base.alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule")
