"""Operators on documents, against plain versions of the same rules. All texts are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import benchmark_overlap, language_id, line_runs, quality_rules, quality_score, shingle_join, source_mix, token_blocks

SCHEMA = "doc_id long, text string, lang string, source string, size int, block string"


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = words(1, 120)
    texts = [base, base, base.upper(), base.replace(" ", "  ", 5), f"{base} tail end", words(2, 80), "", None, "one", "two words", "é 日本 it's",
             "\n".join([words(3, 20)] * 4), f"{words(4, 300)}\n{base}", " \t\n", " ".join(["same"] * 300), words(5, 20_000)]
    out = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, i, "x") for i, t in enumerate(texts)]
    return [*out, out[0]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {tuple(r) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {(i, len(s), component[i]) for i, s in sets.items()}


def test_rows_without_an_id_do_not_hide_links(spark):
    base = words(30, 200)
    rows = [(None, base), *((i, f"{base} {words(40 + i, 20)}") for i in range(12)), (3, f"{base} {words(43, 20)}"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in shingle_join.near_duplicates(docs).collect()} == {0}
    assert Counter(r.doc_id for r in shingle_join.keep_one_of_each(docs).collect()) == {None: 2, 0: 1}


def test_one_row_stays_of_those_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, words(50, 60)), (1, words(50, 60)), (2, ""), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in shingle_join.keep_one_of_each(docs).collect()) == [1, 2, 3]


def test_bitmaps_never_exclude_linked_sets():
    rng = np.random.default_rng(3)
    for n in (1, 5, 64, 65, 700):
        x = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        y = np.unique(np.concatenate([x[len(x) // 8 :], rng.integers(0, 1 << 63, n // 10).astype(np.uint64)]))
        if shingle_join.linked(len(np.intersect1d(x, y)), len(x), len(y)):
            assert shingle_join.may_link(shingle_join.parity_bitmap(x), shingle_join.parity_bitmap(y), len(x), len(y))


def test_quality_counts_equal_plain_counts(docs, rows):
    def plain(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs, covered, seen, again = Counter(zip(w, w[1:], w[2:])), set(), set(), 0
        for k in range(len(w) - 2):
            covered |= {k, k + 1, k + 2} if runs[tuple(w[k : k + 3])] > 1 else set()
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)

    found = quality_rules.first_failures(docs, list(quality_rules.RULES), counts=True)
    assert found.columns == [*docs.columns, "failed_rule", *quality_rules.COUNTS]
    assert Counter((r.doc_id, *(r[c] for c in quality_rules.COUNTS)) for r in found.collect()) == Counter((r[0], *plain(r[1])) for r in rows)


def test_capitals_reject_shouting_but_no_other_script(spark):
    texts = [words(20, 60), words(20, 60).upper(), " ".join(f"слово{chr(0x430 + k % 32)}{chr(0x430 + k // 32)}" for k in range(60)) + " USA"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in quality_rules.keep_good_documents(docs).collect()) == [0, 2]


def test_rule_order_does_not_change_what_is_kept(docs):
    kept = [sorted(r.doc_id for r in quality_rules.first_failures(docs, list(rules)).where("failed_rule IS NULL").collect())
            for rules in (quality_rules.RULES, quality_rules.RULES[::-1])]
    assert kept[0] == kept[1] == sorted(r.doc_id for r in quality_rules.keep_good_documents(docs).collect())


def test_repeated_line_runs_go(spark):
    # Long enough to count on their own: none of these lines.
    texts = ["a\nb\nc\nd", "x\nb\nc\nd\ny", "b\nc", None, "", "a\nb\nc\na\nb\nc", "L" * 250, "k\n" + "L" * 250]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_deleted) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("x\ny", 3), 2: ("b\nc", 0), 3: (None, 0), 4: ("", 0), 5: ("", 6), 6: (texts[6], 0), 7: ("k", 1)}


def test_headings_between_blank_lines_stay(spark):
    texts = ["one\n\nReferences\n\ntwo", "three\n\nReferences\n\nfour", "a\n\nb\nc", "x\na\n\nb\n \nc\n\ny", "same\n" * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: texts[2], 3: "x\n\ny", 4: "same\n" * 3}


def test_line_runs_equal_brute_force(spark):
    rng = np.random.default_rng(21)
    texts = [[str(rng.choice(["a", "b", "c", "d", "", " "])) for _ in range(rng.integers(0, 15))] for _ in range(25)]
    seen, expected = {}, {}
    for doc, lines in enumerate(texts):
        full, gone = [i for i, x in enumerate(lines) if x.strip()], set()
        for k in range(len(full) - 2):
            run = tuple(lines[i] for i in full[k : k + 3])
            first_doc, first_until = seen.setdefault(run, (doc, full[k + 2]))
            if (first_doc, first_until) != (doc, full[k + 2]):
                gone |= set(range(max(full[k], first_until + 1) if first_doc == doc else full[k], full[k + 2] + 1))
        expected[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_runs.drop_repeated_lines(docs).collect()} == expected


def test_short_runs_of_many_words_go(spark):
    a, b, c = "a " * 30, "b " * 21, "c " * 20  # 51 words are enough, 50 are not
    texts = [f"{a}\n{b}", f"x\n{a}\n{b}\ny", f"{a}\n{c}", f"z\n{a}\n{c}", "d " * 51, "d " * 51 + "\nw"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "x\ny", 2: texts[2], 3: texts[3], 4: texts[4], 5: "w"}


def test_token_blocks_round_trip(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    plain, at, expected = Tokenizer.from_file(token_blocks.default_tokenizer()), 0, []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    token_blocks.write_token_blocks(docs, f"{scratch}/ids", token_blocks.default_tokenizer(), block_ids=100)
    assert sorted(map(tuple, token_blocks.read_token_digests(spark, f"{scratch}/ids").collect())) == expected


def test_mix_stays_within_a_block_of_its_weights(spark):
    # One large source beside many small ones: each text is one block long.
    weights = {"large": 73.0, "odd": 2.0**0.5, **{f"small{k}": 25.6 / 2_000 for k in range(2_000)}}
    whole = sum(weights.values())
    docs = spark.createDataFrame([(i, "x" * 8, s) for s, w in weights.items() for i in range(int(9_000 * w / whole) + 1)], "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), block_chars=8)
    order = [r.source for r in mixed.orderBy("slot", "offset").collect()][:3_500]
    for source in ("large", "odd", "small7"):
        ahead = np.cumsum([s == source for s in order]) - weights[source] / whole * np.arange(1, len(order) + 1)
        assert abs(ahead).max() < 1


def test_slots_of_unrounded_weights(spark):
    weights = {"a": 0.5003, "b": 0.3, "c": 0.1927, "d": 0.007}
    sources = spark.createDataFrame(list(weights.items()), "source string, weight double")
    blocks = sources.selectExpr("source", "explode(sequence(0L, 9999L)) AS block")
    rows = [r for r in source_mix.with_slots(blocks, sources).where("slot < 10000").orderBy("slot").collect()]
    for source, part in weights.items():
        mine = [r for r in rows if r.source == source]
        assert abs(np.cumsum(np.bincount([r.slot for r in mine], minlength=10_000)) - part * np.arange(1, 10_001)).max() < 1
        assert [r.block for r in mine] == list(range(len(mine)))


def test_sources_left_share_the_part_of_one_that_ran_out(spark):
    sources = spark.createDataFrame([("a", 2.0, 2), ("b", 1.0, 5), ("c", 1.0, 9)], "source string, weight double, n_blocks long")
    blocks = sources.selectExpr("source", "explode(sequence(0L, n_blocks - 1)) AS block")
    order = "".join(r.source for r in source_mix.with_slots(blocks, sources).orderBy("slot").collect())
    assert (sorted(order[:4]), order[4:12].count("b"), order[12:]) == (["a", "a", "b", "c"], 4, "cccc")


def test_mix_keeps_all_documents(docs):
    mixed = source_mix.mixed_order(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))


def test_benchmark_items_are_found(spark):
    item = words(9, 30)
    docs = spark.createDataFrame([(0, f"{words(10, 90)} {item} {words(11, 90)}"), (1, item.upper().replace(" ", "!! ")), (2, words(12, 200)),
                                  (3, None), (4, ""), (5, " ".join(item.split()[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, words(13, 40)), (9, None), (10, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlap.find_benchmark_items(docs, items).collect()) == [(0, 7), (1, 7)]
    assert sorted(r.doc_id for r in benchmark_overlap.drop_contaminated(docs, items).collect()) == [2, 3, 4, 5]


def test_benchmark_items_are_found_in_scripts_without_spaces(spark):
    rng = np.random.default_rng(14)
    text = lambda low, n: "".join(map(chr, rng.integers(low, low + 40, n)))
    han, thai, quoted = text(0x4E00, 40), text(0xE01, 40), words(15, 30)
    docs = spark.createDataFrame([(0, text(0x4E00, 300) + han + text(0x4E00, 300)), (1, text(0xE01, 90) + thai[:20] + "“" + thai[20:] + text(0xE01, 90)),
                                  (2, "“" + quoted.replace(" ", "” — “") + "”"), (3, text(0x4E00, 600))], "doc_id long, text string")
    items = spark.createDataFrame([(7, han), (8, thai), (9, quoted)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlap.find_benchmark_items(docs, items).collect()) == [(0, 7), (1, 8), (2, 9)]


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    langs = language_id.language_job(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert langs.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
    quality = quality_score.quality_score_job(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out")
    assert quality.selectExpr("avg(int(quality = predicted))").first()[0] > 0.93


def test_texts_without_letters_have_no_language(docs):
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, language_id.fit_languages(docs)).collect()}
    assert [found[i] for i in (6, 7, 13, 0)] == ["und", "und", "und", "en"]


def test_signs_that_are_no_letters_have_no_language(spark, docs):
    signs = spark.createDataFrame([(0, "½ ² 12"), (1, "½ é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(signs, language_id.fit_languages(docs)).collect()}
    assert found == {0: "und", 1: "en"}


def test_empty_tables(docs, scratch, spark):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(none).count() == 0
    assert quality_rules.keep_good_documents(none).count() == 0
    assert line_runs.drop_repeated_lines(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert benchmark_overlap.find_benchmark_items(docs, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert language_id.predict_languages(none, language_id.fit_languages(none)).count() == 0
    stats = quality_score.text_statistics(docs)
    model = quality_score.fit_quality(stats.selectExpr("*", "1 AS quality").limit(0))
    assert {r.score for r in quality_score.score_quality(stats, model).collect()} == {0.495}
    token_blocks.write_token_blocks(none, f"{scratch}/none", token_blocks.default_tokenizer())
    assert token_blocks.read_token_digests(spark, f"{scratch}/none").count() == 0
