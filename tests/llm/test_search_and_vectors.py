"""Repeated bytes, ranked search and whitening against plain versions. All texts and vectors are made up for the tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import repeated_bytes, shared_search, suffix_order, token_blocks, whitening
from shoplens.llm.arrays import Texts

DOCS = "doc_id long, text string, kept string, n_removed int"
ITEMS = "item_id long, text string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstué"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, shared = prose(1, 120), prose(2, 45)
    texts = [base, base, base.replace("a", "e", 3), f"{prose(3, 60)}\n{shared} {prose(4, 50)}", f"{prose(5, 9)} {shared}{prose(6, 70)}", "ab" * 300,
             None, "", "short", " \n", "é" * 150, f"{prose(7, 9_000)} {shared} {prose(8, 9_000)}", *(f"{prose(20 + i, 30)} {shared} {prose(50 + i, 30)}" for i in range(12))]
    out = [(i, t, "x", 5) for i, t in enumerate(texts)]
    return [*out, out[3], (None, base, None, None)]


def without_repeats(rows, length=200):
    texts = [(r[1] or "").encode() for r in rows]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for row, text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        out.append((row[0], row[1], int(gone.sum()), spans, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("hot_sections", [4096, 1])  # with 1, all sections that are compared are cut smaller first
def test_repeated_bytes_equal_brute_force(spark, rows, hot_sections):
    found = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, DOCS), hot_sections)
    assert found.columns == ["doc_id", "text", "kept", "n_removed", "n_spans"]
    assert Counter((r.doc_id, r.text, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.collect()) == without_repeats(rows)


def test_repeated_bytes_of_sections_that_fill_several_batches(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, DOCS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter((r.doc_id, r.text, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found) == without_repeats(rows)


def test_repeated_bytes_of_an_empty_table(spark):
    assert repeated_bytes.drop_repeated_bytes(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("chunk", [1, 5, 1000])
def test_suffix_order_equals_sorted_suffixes(chunk):
    rng = np.random.default_rng(chunk)
    for letters in (1, 2, 3, 250):
        size = rng.integers(0, 25, 9)
        matrix = rng.integers(0, letters, (9, 25)).astype(np.uint8)
        texts = [bytes(row[25 - n :]) for row, n in zip(matrix, size, strict=True)]
        built = suffix_order.SuffixOrder(matrix[:, 25 - size.max() :], size, 4, chunk)
        ordered = sorted(t[i:] for t in texts for i in range(len(t) + 1))
        common = [0, *(next((k for k in range(4) if a[k : k + 1] != b[k : k + 1] or not a[k : k + 1]), 4) for a, b in zip(ordered, ordered[1:]))]
        assert built.rows["common"].tolist() == common
        times = Counter(t[i : i + 4] for t in texts for i in range(len(t) - 3))
        expected = [[times[t[i : i + 4]] > 1 and i + 4 <= len(t) for i in range(len(t))] for t in texts]
        assert [flags[len(flags) - n :].tolist() for flags, n in zip(built.repeated(), size.tolist(), strict=True)] == expected


def ranked(docs, items, top):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = [(row[0], terms(row[1])) for row in docs]
    n_docs, all_terms = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    holding = Counter(term for _, t in held for term in t)
    weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
    out = []
    for item, text in items.items():
        scored = []
        for doc_id, there in held:
            m = 75 + 25 * there.total() * n_docs // all_terms
            score = sum(n * weight(t) * (10**9 * there[t] // (1000 * there[t] + 12 * m)) for t, n in terms(text).items() if there[t])
            if score > 0:
                scored.append((-score, -math.inf if doc_id is None else doc_id))
        out += [(item, place + 1, None if doc_id == -math.inf else doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scored)[:top])]
    return Counter(out)


def test_ranked_search_equals_scoring_every_pair(spark, rows):
    texts = {i: " ".join([*prose(1, 120).split()[i : i + 30], *prose(2, 45).split()[: 2 * i], "SHORT short é"]) for i in range(15)}
    texts |= {50: None, 51: "", 52: "!? ...", 53: "nowhere", None: prose(5, 9), 54: "one more short"}
    listed = [*texts.items(), (0, texts[0])]
    found = shared_search.rank_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(listed, ITEMS), top=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranked(rows, texts, 5)


def test_ranked_search_joins_the_texts_of_an_item_and_takes_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    halves = spark.createDataFrame([(1, "short ab"), (1, prose(1, 5)), (1, None)], ITEMS)
    assert Counter(map(tuple, shared_search.rank_documents(docs, halves).collect())) == ranked(rows, {1: f"short ab {prose(1, 5)}"}, 20)
    assert shared_search.rank_documents(docs, halves.limit(0)).count() == 0
    assert shared_search.rank_documents(docs.limit(0), halves).count() == 0


def test_shared_sums_add_up_to_the_items():
    rng = np.random.default_rng(2)
    items = [rng.choice(40, rng.integers(1, 25)).tolist() for _ in range(30)]
    levels, nodes = shared_search.share_sums(items, 40)
    parts = [Counter([i]) for i in range(40)]
    for left, right in np.concatenate(levels).tolist():
        parts.append(parts[left] + parts[right])
    assert [sum((parts[n] for n in rest), Counter()) for rest in nodes] == [Counter(item) for item in items]
    assert sum(map(len, levels)) + sum(map(len, nodes)) < sum(map(len, items)) * 0.8  # fewer sums than one by one


def test_leading_eigenpairs_equal_a_full_decomposition():
    for size in (1, 7, 64, 260):
        rng = np.random.default_rng(size)
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        values = np.sort(rng.uniform(40, 90, size))[::-1]
        matrix = (turn * values) @ turn.T
        found, axes = whitening.leading_eigenpairs(lambda v: matrix @ v, size, 12, block=6)
        assert np.allclose(found, values[:12], rtol=1e-12)
        assert np.abs(matrix @ axes - axes * found).max() < 1e-10


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((60, 6)) * [1, 2, 3, 4, 5, 0]).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (92, [math.nan] + [0.0] * 5), (93, [math.inf] + [0.0] * 5), (94, []), (95, [1.0])]
    whole = np.floor(64 * np.concatenate([vectors, vectors[:1]]).astype(float)) + 1_000_000
    centred, n = whole - whole.mean(axis=0), len(whole)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[:0:-1], axes[:, :0:-1]  # the last dimension never varies
    found = whitening.whiten(spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<float>")).toPandas()
    found = found.sort_values(["vec_id", "component"], kind="stable")
    assert found.groupby("vec_id").size().to_dict() == {0: 10} | dict.fromkeys(range(1, 60), 5)
    got = found[found.vec_id > 0].whitened.to_numpy().reshape(59, 5)
    expected = (centred @ axes / np.sqrt(values))[1:-1]
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-9)
    exact = np.square(n * whole.astype(int) - whole.astype(int).sum(axis=0)).sum(axis=1)
    assert found[(found.component == 1) & (found.vec_id > 0)].deviation.tolist() == exact[1:-1].tolist()
    assert found.identity_error.max() < 1e-9
    assert math.isclose(found[found.vec_id == 1].explained.sum(), 1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_whitening_without_variance_is_empty(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).count() == 0


def test_long_texts_are_encoded_in_parts_with_the_same_ids(monkeypatch):
    with open(token_blocks.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    texts = Texts(pa.array(["", prose(1, 400), "x" * 300, "", "a b", prose(2, 90), "  "]))
    ids, counts = token_blocks.PieceEncoder(definition).encode(texts)
    monkeypatch.setattr(token_blocks, "PART_BYTES", 64)
    assert len(list(token_blocks.bounded_parts(texts))) > 20
    in_parts, counts_in_parts = token_blocks.PieceEncoder(definition).encode(texts)
    assert in_parts.tolist() == ids.tolist() and counts_in_parts.tolist() == counts.tolist()
