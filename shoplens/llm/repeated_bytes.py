"""Delete every stretch of text that also stands elsewhere in the corpus, down to the byte.

A stretch counts from ``LENGTH`` bytes on. Which strings of that length occur twice is read from sorted suffixes
(``suffix_order``). The suffixes of a whole corpus fit no task, so strings that can be equal are brought together first:

1. Each string of LENGTH bytes has an anchor, the run of ANCHOR bytes in it with the least hash. Equal strings have equal
   anchors. Neighbouring strings mostly share theirs, so a text falls into sections, each with one anchor.
2. A section whose anchor occurs nowhere else repeats nothing. Sections that are equal throughout repeat each other.
3. Different sections with the same anchor are brought to one task, one copy of each, and cut smaller by the way to the
   anchor. Those still equal in part only are sorted together and compared suffix by suffix, with a short code in place of
   the text that they have in common.
   Where very many share an anchor, their sections are cut before they are brought together, by more of the text around it.

All strings are judged on the text as it came in, so the order of documents doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrays import Texts, hash_spans, mix, ranges, rolling_hashes, rolling_sums, rolling_windows, slices
from shoplens.llm.suffix_order import SuffixOrder
from shoplens.session import data_path, fresh_path

LENGTH = 200
ANCHOR = 120
HOT_SECTIONS = 4_096  # different sections with one anchor from which they are cut smaller
STEP = 10  # strings in such a smaller section
COMMON = LENGTH - STEP + 1  # bytes that all strings of a smaller section share
CODE = 7  # signs that stand for such a common text while suffixes are sorted
NOT_TEXT = np.array([0xC0, 0xC1, *range(0xF5, 0xFF)], np.uint8)  # these signs: bytes that UTF-8 text never has
SORTED_BYTES = 4 << 20  # sections sorted together, unless one anchor has more
_PART = 1 << 19  # bytes hashed at once
_PLACE = np.uint64((1 << 20) - 1)
SECTION_SCHEMA = "key long, start int, n int, lead int, anchor long, content long"
PIECE_SCHEMA = "family long, key long, start int, n int, lead int, alone boolean, bytes binary"
RUN_SCHEMA = "key long, start int, n int"


def _least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    padded = np.append(values, np.full(-len(values) % size, ~np.uint64(0))).reshape(-1, size)
    upto = np.minimum.accumulate(padded, axis=1).ravel()
    onwards = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(onwards[:n], upto[size - 1 : size - 1 + n])


def sections(texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
    """The sections of all texts: text, first string, number of strings, way to the anchor, hashes of anchor and section."""
    for low in range(0, len(texts.data) - LENGTH + 1, _PART):
        data = texts.data[low : low + _PART + LENGTH - 1]
        sums, n = rolling_sums(data), len(data) - LENGTH + 1
        anchors = rolling_windows(sums, ANCHOR)
        place = (_least_in_windows(anchors & ~_PLACE | np.arange(len(anchors), dtype=np.uint64), LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
        ends = texts.at[(texts.at > low) & (texts.at < low + len(data))] - low
        across = np.zeros(n + 1, np.int32)  # strings that would run on into the next text
        np.add.at(across, np.clip(ends - LENGTH + 1, 0, n), 1)
        np.add.at(across, np.minimum(ends, n), -1)
        starts = np.flatnonzero(np.cumsum(across[:-1]) == 0)
        place = place[starts]
        first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        count = np.diff(np.append(first, len(starts)))
        start, place = starts[first], place[first]
        text = np.searchsorted(texts.at, low + start, "right") - 1
        yield (text, low + start - texts.at[text], count, place - start, anchors[place].view(np.int64),
               rolling_hashes(sums, start, start + count + LENGTH - 1).view(np.int64))


def _find_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch):
            for text, start, n, lead, anchor, content in sections(texts):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (start, n, lead)), pa.array(anchor), pa.array(content)],
                    names=["key", "start", "n", "lead", "anchor", "content"])


def _cut_smaller(data: np.ndarray, at: np.ndarray, n: np.ndarray, lead: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sections of at most STEP strings: their old section, first string there, number of strings and new common hash.

    Sections are cut by the way to the anchor, and those with the same text in all their strings belong together.
    """
    last = lead - n + 1
    parts = lead // STEP - last // STEP + 1
    owner = np.repeat(np.arange(len(at)), parts)
    band = ranges(last // STEP, parts)  # ways from band * STEP to band * STEP + STEP - 1
    far, near = np.minimum(band * STEP + STEP - 1, lead[owner]), np.maximum(band * STEP, last[owner])
    common = np.repeat(at[owner] + lead[owner] - band * STEP, COMMON) + np.tile(np.arange(COMMON), len(owner))
    edges = np.arange(len(owner) + 1) * COMMON
    return owner, lead[owner] - far, far - near + 1, (mix(anchor[owner].view(np.uint64) + band.astype(np.uint64))
                                                      + hash_spans(data[common], edges[:-1], edges[1:])).view(np.int64)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the listed sections, with the hash (``family``) that all sections to compare it with have too."""
    for batch in batches:
        for rows, texts in slices(batch):
            listed = rows.column(2)
            owner = np.repeat(np.arange(len(rows)), listed.value_lengths().to_numpy())
            start, n, lead, anchor, alone, hot = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
            start, n, lead = (x.astype(np.int64) for x in (start, n, lead))
            whole = np.flatnonzero(~hot)
            again = np.flatnonzero(hot)
            old, offset, fewer, common = _cut_smaller(texts.data, texts.at[owner[again]] + start[again], n[again], lead[again], anchor[again])
            source = np.concatenate([whole, again[old]])
            start = np.concatenate([start[whole], start[again[old]] + offset])
            n, family = np.concatenate([n[whole], fewer]), np.concatenate([anchor[whole], common])
            lead = np.concatenate([lead[whole], lead[again[old]] - offset])
            owner, size = owner[source], n + LENGTH - 1
            content = texts.data[ranges(texts.at[owner] + start, size)]
            edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(family), rows.column(0).take(pa.array(owner)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(lead.astype(np.int32)), pa.array(alone[source].astype(bool)), pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(edges), pa.py_buffer(content)])],
                names=["family", "key", "start", "n", "lead", "alone", "bytes"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of every run of marked cells."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edges == 1)
    return row, start, np.nonzero(edges == -1)[1] - start


def _shortened(data: np.ndarray, at: np.ndarray, n: np.ndarray, before: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sections of ``n`` strings flush right, their common text replaced by a code for its group, and their new lengths.

    Every string of such a section holds the whole common text, which starts ``before`` bytes after the section. So strings are
    equal where their shortened forms are.
    """
    size = n + LENGTH - 1 - COMMON + CODE
    width = int(size.max(initial=0))
    texts = np.zeros((len(n), width), np.uint8)
    begin, after, flat = np.arange(1, len(n) + 1) * width - size, size - CODE - before, texts.ravel()
    flat[ranges(begin, before)] = data[ranges(at, before)]
    flat[(begin + before)[:, None] + np.arange(CODE)] = NOT_TEXT[group[:, None] // len(NOT_TEXT) ** np.arange(CODE) % len(NOT_TEXT)]
    flat[ranges(begin + before + CODE, after)] = data[ranges(at + before + COMMON, after)]
    return texts, size


def _compare(pieces: pa.Table) -> pa.RecordBatch:
    """The strings that stand in several of these sections, for sections of which there is one copy.

    Most of a section either equals part of another one throughout or has nothing in common with any. Both are told apart on
    sections cut smaller, so that suffixes are sorted only for those that are equal in part, one copy of each.
    """
    family, start, n, lead = (pieces[c].to_numpy().astype(np.int64) for c in ("family", "start", "n", "lead"))
    data = np.frombuffer(b"".join(pieces["bytes"].to_pylist()), np.uint8)
    at = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
    owner, offset, n, common = _cut_smaller(data, at, n, lead, family)
    _, group, times = np.unique(common, return_inverse=True, return_counts=True)
    shared = times[group] > 1
    owner, offset, n, group = owner[shared], offset[shared], n[shared], group[shared]
    size = n + LENGTH - 1
    data, edges = data[ranges(at[owner] + offset, size)], np.concatenate([[0], np.cumsum(size)])
    _, first, same, copies = np.unique(hash_spans(data, edges[:-1], edges[1:]), return_index=True, return_inverse=True, return_counts=True)
    start, alone, copied = start[owner] + offset, pieces["alone"].to_numpy()[owner], copies[same] > 1
    unlike = first[np.bincount(group[first], minlength=len(times))[group[first]] > 1]
    texts, size = _shortened(data, edges[unlike], n[unlike], (lead[owner] - offset)[unlike] % STEP, group[unlike])
    flags = SuffixOrder(texts, size, LENGTH - COMMON + CODE).repeated() if len(unlike) else np.zeros((0, 0), bool)
    flags &= (alone & ~copied)[unlike][:, None]
    row, begin, length = _runs(flags)
    begin += size[row] - flags.shape[1]
    row, whole = unlike[row], np.flatnonzero(alone & copied)
    start = np.concatenate([start[whole], start[row] + begin])
    return pa.RecordBatch.from_arrays([pieces["key"].combine_chunks().take(pa.array(owner[np.concatenate([whole, row])])), pa.array(start.astype(np.int32)),
                                       pa.array(np.concatenate([n[whole], length]).astype(np.int32))], names=["key", "start", "n"])


def _compare_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sections that arrive sorted by family, whole families at a time."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        waiting = part if waiting is None else pa.concat_tables([waiting, part])
        family, size = waiting["family"].to_numpy(), np.cumsum(waiting["n"].to_numpy().astype(np.int64) + LENGTH - 1)
        ends = np.flatnonzero(np.diff(family)) + 1  # the last family may go on
        low = 0
        for high, following in zip(ends, np.append(ends, 0)[1:], strict=True):
            if size[high - 1] - (size[low - 1] if low else 0) >= SORTED_BYTES or not following:
                yield _compare(waiting.slice(low, high - low))
                low = high
        waiting = waiting.slice(low)
    if waiting is not None:
        yield _compare(waiting)


def repeated_strings(texts: DataFrame, hot_sections: int = HOT_SECTIONS) -> DataFrame:
    """Where strings of LENGTH bytes start that stand elsewhere too: ``key``, ``start`` in bytes, and ``n`` in a row.

    ``texts`` has ``key`` and ``text``. Rows with equal keys must have equal texts.
    """
    anchor, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = (texts.mapInArrow(_find_sections, SECTION_SCHEMA)
             .withColumn("sharing", F.count("*").over(anchor)).where("sharing > 1")
             .withColumn("copies", F.count("*").over(same))
             .withColumn("first", F.row_number().over(same.orderBy("key", "start")) == 1)
             .withColumn("different", F.count_if("first").over(anchor))
             .where("copies > 1 OR different > 1")
             .select("key", "start", "n", "lead", "anchor", (F.col("copies") == 1).alias("alone"),
                     (F.col("first") & (F.col("different") > 1)).alias("compared"), (F.col("different") > hot_sections).alias("hot")))
    path = fresh_path(texts.sparkSession, "sections")
    found.write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    listed = (found.where("compared").groupBy("key")
              .agg(F.collect_list(F.struct("start", "n", "lead", "anchor", "alone", "hot")).alias("sections")))
    pieces = texts.join(listed, "key").select("key", "text", "sections").mapInArrow(_cut_out, PIECE_SCHEMA)
    compared = pieces.repartition("family").sortWithinPartitions("family").mapInArrow(_compare_families, RUN_SCHEMA)
    return found.where("NOT alone").select("key", "start", "n").unionAll(compared)


def drop_repeated_bytes(docs: DataFrame, hot_sections: int = HOT_SECTIONS) -> DataFrame:
    """All documents and columns, with ``kept``, ``n_removed`` and ``n_spans`` added.

    ``kept`` has the UTF-8 bytes of the text that no string of LENGTH bytes covers which also starts anywhere else, in the same
    or another document. It is binary, since a cut can fall within a character. No copy is spared, not even the first.
    ``n_spans`` counts the stretches taken out. Shorter texts stay whole; null and empty ones keep nothing and lose nothing.
    Repeated rows are copies of each other. Columns of ``docs`` named like the added ones are replaced. An empty table gives
    an empty result.
    """
    docs = docs.drop("kept", "n_removed", "n_spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.xxhash64(F.struct("doc_id"), text).alias("key"), text.alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    runs = (repeated_strings(keyed.select("key", "text"), hot_sections).groupBy("key")
            .agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                listed = rows.column(2)
                start, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in listed.flatten().flatten())
                start += np.repeat(texts.at[:-1], listed.value_lengths().fill_null(0).to_numpy())
                change = np.zeros(len(texts.data) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, start + n + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = texts.count(gone)
                begins, _ = texts.spans(gone)
                edges = (texts.at - np.concatenate([[0], np.cumsum(removed)])).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), texts.size, [None, pa.py_buffer(edges), pa.py_buffer(texts.data[~gone])])
                yield pa.RecordBatch.from_arrays([rows.column(0), kept, pa.array(removed), pa.array(np.diff(np.searchsorted(begins, texts.at)))],
                                                 names=["row", "kept", "n_removed", "n_spans"])

    return keyed.join(runs, "key", "left").select("row", "text", "runs").mapInArrow(remove, schema).select("row.*", "kept", "n_removed", "n_spans")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that stand elsewhere, as figures and a checksum."""
    docs = spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_bytes(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
