"""Tokenize documents into a compact binary file of token ids, and read it back.

The ids of all documents form one sequence in ascending ``doc_id`` order, each document closed by
an end id. The sequence is cut into shards (one per sorted partition) and blocks of a fixed number
of ids. A block is stored as bit planes: plane k holds bit k of every id, packed and compressed
with zstandard. High planes are nearly constant, so they take almost no room.

Blocks are rows of a Parquet table, written by Spark's own committer: any storage that Spark can
write will do, and a lost executor leaves no half-written shard. The columns beside the planes are
the chunk index. They can be read without touching the planes:

    shard, block      position in the sequence
    first_id          ids of the shard before this block
    n_ids             ids in the block
    doc_ids, doc_lens the documents with ids in this block, and how many
    continues         whether the first of them began in an earlier block
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrays import IS_SPACE, Texts, fold_case, hash_spans, ranges, slices
from shoplens.session import data_path, fresh_path

END_ID = 1
BLOCK_IDS = 65_536
BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids int, doc_ids array<long>, doc_lens array<int>, "
                "continues boolean, planes array<binary>")
DIGEST_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids_crc32 long"

PART_BYTES = 1 << 20  # text encoded at once; encoding takes about 30 times its size
_CACHED_PIECES = 500_000  # distinct pieces remembered by a worker, about 25 MB
_LETTER, _DIGIT, _OTHER, _RARE = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[*range(0x00, 0x09), *range(0x0E, 0x20), 0x27, 0x7F, 0xC0, 0xC1, 0xC2, *range(0xC4, 0x100)]] = _RARE


class PieceEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct piece only once.

    The vocabulary's splitter never joins text across white space, and within it separates
    letters, single digits and other signs. Words of ASCII and Latin-1 letters are cut the same way
    here. A word with any other character or an apostrophe goes to the tokenizer whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content.encode() for token in self.full.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [" ".join(pieces[i : i + 250]) for i in range(0, len(pieces), 250)]
        found = [np.array(e.ids, np.uint32) for e in self.plain.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)

    def _encode_whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in self.full.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate(found) if found else np.zeros(0, np.uint32), np.array([len(x) for x in found], np.int64)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> None:
        text = data.tobytes()
        cut = lambda rows: [text[s:e].decode() for s, e in zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)]
        order = np.concatenate([np.flatnonzero(~whole), np.flatnonzero(whole)])
        a, a_len = self._encode_plain(cut(np.flatnonzero(~whole)))
        b, b_len = self._encode_whole(cut(np.flatnonzero(whole)))
        length = np.concatenate([a_len, b_len])
        known = np.concatenate([self.known, keys[order]])
        start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        rank = np.argsort(known)
        self.ids = np.concatenate([self.ids, a, b])
        self.known, self.start, self.length = known[rank], start[rank], np.concatenate([self.length, length])[rank]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        found, counts = [np.zeros(0, np.uint32)], np.zeros(texts.size, np.int64)
        for low, part in bounded_parts(texts):
            ids, n = self._encode_part(part)
            found.append(ids)
            counts[low : low + part.size] += n
        return np.concatenate(found), counts

    def _encode_part(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        raw = texts.data
        kind = _KIND[raw]
        after = np.concatenate([raw[:0], np.zeros(min(len(raw), 1), np.uint8), raw[:-1]])
        kind[(after == 0xC3) & ((raw == 0x97) | (raw == 0xB7))] = _RARE  # multiplication and division signs
        inside = ~IS_SPACE[raw]
        starts, ends = texts.spans(inside)
        rare = np.flatnonzero(inside & (kind == _RARE))
        odd = np.searchsorted(rare, ends) > np.searchsorted(rare, starts)
        for token in self.special:  # their strings are one token wherever they stand
            if token[:1] and token in raw.tobytes():
                first = np.flatnonzero(raw == token[0])
                odd |= np.searchsorted(first, ends) > np.searchsorted(first, starts)
        low = fold_case(raw)
        begins = np.zeros(len(raw) + 1, bool)
        begins[1:-1] = inside[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
        in_odd = np.zeros(len(raw) + 1, np.int8)
        in_odd[starts[odd]] += 1
        in_odd[ends[odd]] -= 1
        begins[:-1] &= np.cumsum(in_odd[:-1], dtype=np.int8) == 0
        begins[starts] = True
        piece = np.flatnonzero(begins)
        word = np.searchsorted(starts, piece, "right") - 1
        stop = np.minimum(np.append(piece[1:], len(raw)), ends[word]) if len(piece) else piece
        whole = odd[word] if len(piece) else np.zeros(0, bool)
        low = np.where(np.cumsum(in_odd[:-1], dtype=np.int8) > 0, raw, low)
        keys = hash_spans(low, piece, stop) + whole.astype(np.uint64)
        distinct, where, each = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > _CACHED_PIECES:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            self._learn(distinct[new], low, piece[where[new]], stop[where[new]], whole[where[new]])
        at = np.searchsorted(self.known, distinct)[each]
        length = self.length[at]
        ids = self.ids[ranges(self.start[at], length)]
        total = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(total[np.searchsorted(piece, texts.at)])


def bounded_parts(texts: Texts) -> Iterator[tuple[int, Texts]]:
    """The texts in parts of about PART_BYTES, each with the number of its first text.

    A longer text is cut before white space, which no token spans. Only a longer word stays whole.
    """
    low, at = 0, 0  # the next text and byte
    while low < texts.size:
        high = max(int(np.searchsorted(texts.at, at + PART_BYTES, "right")) - 1, low + 1)
        end = int(texts.at[high])
        if end - at > PART_BYTES:
            blank = int(np.argmax(IS_SPACE[texts.data[at + PART_BYTES : end]]))
            end = at + PART_BYTES + blank if IS_SPACE[texts.data[at + PART_BYTES + blank]] else end
        yield low, texts.part(low, high, at, end)
        low, at = (high if end == texts.at[high] else low), end


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed bit planes of a block, lowest bit first, up to the highest bit in use."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    used = int(ids.max()).bit_length() if len(ids) else 0
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.packbits(bits[:, k]).tobytes()) for k in range(used)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block, from ``to_planes``."""
    unpack = zstandard.ZstdDecompressor()
    bits = np.zeros((n_ids, 32), np.uint8)
    for k, plane in enumerate(planes):
        bits[:, k] = np.unpackbits(np.frombuffer(unpack.decompress(plane), np.uint8), count=n_ids)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


@functools.lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of this worker process; what it has learned serves later tasks."""
    return PieceEncoder(definition)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, order_by: tuple[str, ...] = ("doc_id",),
                       end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode the whole text of every document and write the ids below ``path``.

    A null or empty text has the end id only. Documents follow each other in the order of the
    ``order_by`` columns (nulls first); repeated rows are all written. An empty table gives an
    empty output. Other columns are ignored. One block and one slice of text are in memory at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        shard = TaskContext.get().partitionId()
        waiting, doc_ids, doc_lens, n_waiting, block, continues = [], [], [], 0, 0, False

        def close(n: int) -> pa.RecordBatch:
            nonlocal waiting, doc_ids, doc_lens, n_waiting, block, continues
            ids = np.concatenate(waiting)
            row = {"shard": shard, "block": block, "first_id": block * block_ids, "n_ids": n, "planes": to_planes(ids[:n])}
            upto = np.cumsum(doc_lens)
            last = int(np.searchsorted(upto, n))
            over = int(upto[last]) - n
            row |= {"doc_ids": doc_ids[: last + 1], "doc_lens": [*doc_lens[:last], doc_lens[last] - over],
                    "continues": continues}
            done = last if over else last + 1
            doc_ids, doc_lens = doc_ids[done:], doc_lens[done:]
            if over:
                doc_lens[0] = over
            waiting, n_waiting, block, continues = [ids[n:]], n_waiting - n, block + 1, over > 0
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for rows, texts in slices(batch):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                waiting.append(ids)
                n_waiting += len(ids)
                doc_ids += rows.column(0).to_pylist()
                doc_lens += (counts + 1).tolist()
                while n_waiting >= block_ids:
                    yield close(block_ids)
        if n_waiting:
            yield close(n_waiting)

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lens", pa.list_(pa.int32())),
                        ("continues", pa.bool_()), ("planes", pa.list_(pa.binary()))])
    keys = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order_by)]
    names = [f"_order{i}" for i in range(len(order_by))]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keys)
     .repartitionByRange(*names).sortWithinPartitions(*names, "doc_id", "text")
     .select("doc_id", "text").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode every block and return per document its place in the sequence and a checksum.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id,
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_doc = None  # the document that the last block ended in: it may go on in the next
        for batch in batches:
            for row in batch.to_pylist():
                ids, out, at = from_planes(row["planes"], row["n_ids"]).tobytes(), [], 0
                for k, (doc_id, n) in enumerate(zip(row["doc_ids"], row["doc_lens"], strict=True)):
                    part = ids[at * 4 : (at + n) * 4]
                    if k == 0 and row["continues"]:
                        open_doc[3:] = open_doc[3] + n, zlib.crc32(part, open_doc[4])
                    else:
                        out += [open_doc] if open_doc else []
                        open_doc = [doc_id, row["shard"], row["first_id"] + at, n, zlib.crc32(part)]
                    at += n
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], schema=schema)
        if open_doc:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in open_doc], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each shard
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    found = (blocks.repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(digests, DIGEST_SCHEMA))
    return (found.join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def token_blocks_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` and return each document's digest, read from the files."""
    path = fresh_path(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(data_path(data_dir, "documents")), path, tokenizer_file or default_tokenizer())
    return read_token_digests(spark, path)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
