"""Remove passages that an earlier document already has: every 50-byte string that also starts in a document of smaller id.

Strings that occur in several documents are found by suffix arrays of shards.  A shard does not hold whole documents: each
50-byte window has an anchor, its 24-byte piece of lowest hash, and all windows with equal anchors meet in one shard.
Windows are only sent there if their anchor occurs in another document, which a first pass over the texts finds out.  In
a shard, equal pieces of text are held once, with the smallest doc_id; Larsson-Sadakane refinement sorts their suffixes, and
Kasai's scan gives the common prefixes of neighbours.  Exact copies of an earlier document repeat it as a whole and take no
part in the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.words import MIXERS, scramble
from basketcast.session import materialize

LENGTH = 50
ANCHOR = 24
STRIDE = 8  # values compared at once when a common prefix grows
SHARD_BITS = 12
SHARDS = 1 << SHARD_BITS
FILTER_BITS = 16
BATCH_BYTES = 2 << 20


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_ids, bytes and ends of documents, about ``BATCH_BYTES`` at a time."""
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
        ids, start = batch.column(0).to_numpy(zero_copy_only=False), 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")) - 1)
            size = int(offsets[stop] - offsets[start])
            data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[start])) if size else np.zeros(0, np.uint8)
            yield ids[start:stop], data, offsets[start + 1:stop + 1] - offsets[start]
            start = stop


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first and last window, hash of the anchor and document number."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    powers = [MIXERS[0]]
    for _ in range(3):
        powers.append(powers[-1] * powers[-1])
    hashes = [data.astype(np.uint64) + np.uint64(1)]
    for k, power in enumerate(powers):
        hashes.append(hashes[-1][:-(1 << k)] * power + hashes[-1][1 << k:])
    full = scramble(hashes[4][:-8] * powers[3] + hashes[3][16:])
    lowest = (full & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(full), dtype=np.uint64)
    for step in (1, 2, 4, 8, LENGTH - ANCHOR + 1 - 16):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    owners = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(lowest)]
    whole = ends[owners] - np.arange(len(lowest)) >= LENGTH
    change = np.append(True, (lowest[1:] != lowest[:-1]) | (owners[1:] != owners[:-1]))
    first = np.flatnonzero(whole & change)
    last = np.flatnonzero(whole & np.append(change[1:] | ~whole[1:], True))
    anchors = full[(lowest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return first, last, scramble(anchors), owners[first]  # lowest hashes are small numbers: spread them over all shards


def _shared_anchors(docs: DataFrame) -> np.ndarray:
    """For every shard, a row of 2 ** ``FILTER_BITS`` bits that mark anchors found in two documents or more.

    The table has this size whatever the input's; a fuller one lets more windows through to the shards.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in _batches(batches):
            _, _, anchors, owners = find_anchors(data, ends)
            once = np.unique((owners.astype(np.uint64) << np.uint64(32 + SHARD_BITS)) | (anchors >> np.uint64(32 - SHARD_BITS)))
            values = np.sort(once & np.uint64((1 << (32 + SHARD_BITS)) - 1))
            cuts = np.searchsorted(values >> np.uint64(32), np.arange(SHARDS + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_pydict({"shard": np.arange(SHARDS), "anchors": [
                values[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]})

    def mark(table: pa.Table) -> pa.Table:
        values = np.sort(np.frombuffer(b"".join(table.column("anchors").to_pylist()), "<u4"))
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[values[1:][values[1:] == values[:-1]] >> np.uint32(32 - FILTER_BITS)] = True
        return pa.table({"shard": table.column("shard")[:1], "bits": [np.packbits(bits).tobytes()]})

    rows = (docs.mapInArrow(collect, "shard long, anchors binary").where("length(anchors) > 0")
            .groupBy("shard").applyInArrow(mark, "shard long, bits binary").collect())
    table = np.zeros((SHARDS, 1 << (FILTER_BITS - 3)), np.uint8)
    for shard, bits in rows:
        table[shard] = np.frombuffer(bits, np.uint8)
    return table


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes of ``text`` (uint16), in the order of their first ``LENGTH`` values at least.

    Larsson-Sadakane refinement: suffixes sorted by their first h values are told apart by the ranks of the suffixes h places
    further on, and only groups of suffixes that are still equal are sorted again.
    """
    n = len(text)
    padded = np.append(text, np.zeros(4, text.dtype)).astype(np.uint64)
    key = ((padded[:n] * np.uint64(512) + padded[1:n + 1]) * np.uint64(512) + padded[2:n + 2]) * np.uint64(512) + padded[3:n + 3]
    order = np.argsort(key, kind="stable") if n >> 28 else (
        np.sort(key << np.uint64(28) | np.arange(n, dtype=np.uint64)) & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    bits, h = np.uint64(n.bit_length()), 4
    while h < LENGTH:
        equal = np.flatnonzero(~new | ~np.append(new[1:], True))  # places in groups of two or more
        if not len(equal):
            break
        at = order[equal]
        after = rank[np.minimum(at + h, n)].astype(np.uint64)
        if 3 * int(bits) <= 64:
            packed = np.sort(((rank[at].astype(np.uint64) << bits | after) << bits) | at.astype(np.uint64))
            at = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        else:
            at = at[np.lexsort((after, rank[at]))]
        after, group = rank[np.minimum(at + h, n)], rank[at]
        order[equal] = at
        new[equal] = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
        rank[at] = (np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1)[equal]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length, up to ``LENGTH``, of the common prefix of each suffix and the one before it in ``order``.

    Kasai's scan: the next suffix shares at most one value less with its neighbour.  That holds where the order of the two is
    settled, so the scan starts anew after equal ones.  All pieces of the text, from ``starts`` to ``ends``, are scanned side by
    side.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    padded = np.append(text, np.full(LENGTH + STRIDE, 0xFFFF, text.dtype))  # equals no value of the text
    ahead = np.arange(STRIDE)
    lengths = np.zeros(n, np.int64)
    pieces = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[pieces], (ends - starts)[pieces]
    shared = np.zeros(len(starts), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        active = int(np.searchsorted(-sizes, -step, "left"))
        at = starts[:active] + step
        own = np.where(shared[:active] < LENGTH, np.maximum(shared[:active] - 1, 0), 0)
        other = before[at]
        open_ = np.flatnonzero(other < n)
        own[other >= n] = 0
        while len(open_):
            a, b = at[open_] + own[open_], other[open_] + own[open_]
            same = padded[a[:, None] + ahead] == padded[b[:, None] + ahead]
            more = np.where(same.all(axis=1), STRIDE, same.argmin(axis=1))
            own[open_] += more
            open_ = open_[(more == STRIDE) & (own[open_] < LENGTH)]
        own = np.minimum(own, LENGTH)
        shared[:active] = own
        lengths[at] = own
    return lengths[order]


def _repeats(doc_ids: np.ndarray, places: np.ndarray, pieces: pa.Array) -> pa.Table:
    """Passages (doc_id, start, stop) of the pieces of one shard that documents of smaller id have too."""
    coded = pieces.dictionary_encode()
    owner = coded.indices.to_numpy().astype(np.int64)
    smallest = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(smallest, owner, doc_ids)
    offsets = np.frombuffer(coded.dictionary.buffers()[1], np.int32, len(smallest) + 1).astype(np.int64)
    sizes = np.diff(offsets)
    ends = np.cumsum(sizes + 1) - 1  # a zero after each piece
    starts = ends - sizes
    text = np.zeros(int(ends[-1]) + 1, np.uint16)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = np.frombuffer(coded.dictionary.buffers()[2], np.uint8, int(sizes.sum())).astype(np.uint16) + 1
    order = suffix_array(text)
    new = common_prefixes(text, order, starts, ends + 1) < LENGTH
    new[0] = True
    holder = np.repeat(smallest, sizes + 1)[order]
    first = np.minimum.reduceat(holder, np.flatnonzero(new))[np.cumsum(new) - 1]
    earliest = np.empty(len(text), np.int64)
    earliest[order] = first

    windows = (sizes - LENGTH + 1)[owner]
    upto = np.cumsum(windows)
    row = np.repeat(np.arange(len(owner)), windows)
    step = np.arange(len(row)) - (upto - windows)[row]
    known = earliest[starts[owner][row] + step] < doc_ids[row]
    edge = np.append(True, row[1:] != row[:-1])
    begin = np.flatnonzero(known & (edge | ~np.append(False, known[:-1])))
    close = np.flatnonzero(known & (np.append(edge[1:], True) | ~np.append(known[1:], False)))
    return pa.table({"doc_id": doc_ids[row[begin]], "start": places[row[begin]] + step[begin],
                     "stop": places[row[close]] + step[close] + LENGTH})


def exact_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text a document of smaller id has too, as passages (doc_id, start, stop).

    A doc_id with several texts only counts if that holds for each of them.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    digest = F.when(size >= LENGTH, F.sha2("text", 256)).otherwise(F.col("doc_id").cast("string"))  # short texts repeat nothing
    hashed = materialize(docs.select("doc_id", size.cast("long").alias("size"), digest.alias("digest")), "text-hashes")
    firsts = hashed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return (hashed.join(firsts.where("n > 1"), "digest", "left").groupBy("doc_id")
            .agg(F.min(F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))).alias("copied"), F.max("size").alias("stop"))
            .where("copied").select("doc_id", F.lit(0).cast("long").alias("start"), "stop"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text), in bytes, that documents of smaller id have too: doc_id, start, stop.

    Passages of one document may overlap; together they cover all that is repeated.  Rows without a doc_id are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    copies = materialize(exact_copies(rows), "copies")
    rows = rows.join(copies, "doc_id", "left_anti")
    marked = _shared_anchors(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, ends in _batches(batches):
            first, last, anchors, owners = find_anchors(data, ends)
            shard = (anchors >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
            bit = ((anchors >> np.uint64(64 - SHARD_BITS - FILTER_BITS)) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            used = np.flatnonzero((marked[shard, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
            used = used[np.argsort(shard[used], kind="stable")]
            sizes = last[used] - first[used] + LENGTH
            upto = np.cumsum(sizes)
            text = data[np.repeat(first[used] - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]
            cuts = np.searchsorted(shard[used], np.arange(SHARDS + 1))
            places = first[used] - np.append(0, ends)[owners[used]]
            upto = np.append(0, upto)
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({"shard": full} | {name: pa.array(
                [values[a:b].tobytes() for a, b in zip(bounds[full], bounds[full + 1])], pa.binary()) for name, values, bounds in (
                    ("ids", ids[owners[used]].astype("<i8"), cuts), ("places", places.astype("<i4"), cuts),
                    ("sizes", sizes.astype("u1"), cuts), ("pieces", text, upto[cuts]))})

    def merge(table: pa.Table) -> pa.Table:
        joined = {name: b"".join(table.column(name).to_pylist()) for name in ("ids", "places", "sizes", "pieces")}
        offsets = np.append(0, np.cumsum(np.frombuffer(joined["sizes"], "u1"), dtype=np.int64)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined["pieces"])])
        return _repeats(np.frombuffer(joined["ids"], "<i8"), np.frombuffer(joined["places"], "<i4").astype(np.int64), pieces)

    return (rows.mapInArrow(cut, "shard long, ids binary, places binary, sizes binary, pieces binary")
            .groupBy("shard").applyInArrow(merge, "doc_id long, start long, stop long").unionByName(copies))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take repeated passages out of every row of ``docs`` (doc_id, text; a null text counts as empty).

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes).  Rows that repeat a doc_id
    count as one document: they do not remove each other's text, and what one of them repeats is removed from all.
    """
    found = materialize(find_repeats(docs).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), "repeats")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(found, "doc_id", "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, starts, stops in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.minimum(np.array(starts or [], np.int64), len(data)), 1)
                np.add.at(change, np.minimum(np.array(stops or [], np.int64), len(data)), -1)
                gone = np.cumsum(change)[:len(data)] > 0
                out.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                            data[~gone].tobytes()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], pa.schema(
                [*((name, pa.int64()) for name in names[:4]), ("kept", pa.binary())]))

    return rows.mapInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept_sha256 (hash of the remaining bytes)."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
