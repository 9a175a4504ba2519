"""Benchmark passages in training documents, found by spaced seeds although some words were replaced.

Twelve neighbouring words form a window, in four blocks of three.  Each of six masks ignores two blocks and hashes
the words of the other two.  If at most two of the twelve words differ, they touch at most two blocks, so at least
one mask gives equal hashes in the document and in the benchmark.  Equal hashes are joined, and every such pair of
windows is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.words import Words, scramble, split_words
from basketcast.session import materialize

WINDOW = 12
BLOCK = 3
MOST_REPLACED = 2
SHORTEST_ITEM = 5
MASKS = [[k for k in range(WINDOW) if k // BLOCK not in ignored]
         for ignored in combinations(range(WINDOW // BLOCK), MOST_REPLACED)]
FILTER_BITS = 24


def _seeds(batches: Iterator[pa.RecordBatch], short: list[int], accept) -> Iterator[pa.RecordBatch]:
    """Seeds of the windows in batches of (id, text): seed, id, place and the words' hashes, one row each.

    Words count in small letters and without punctuation.  ``short`` lists lengths of windows that are hashed whole,
    beside those under ``MASKS``.  ``accept(seeds, size, words in the text)`` says which seeds are of use.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            words = split_words(part.column(1))
            plain = pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\p{L}\p{M}\p{N}]+", "")
            hashes = Words(plain, words.codes, words.ends).hashes()
            for mask in [*MASKS, *map(range, short)]:
                size = WINDOW if isinstance(mask, list) else len(mask)
                counts = np.maximum(words.counts - size + 1, 0)
                ends = np.cumsum(counts)
                owners = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(owners)) + (words.starts - ends + counts)[owners]
                seeds = np.full(len(at), 1 + sum(1 << k for k in mask) * WINDOW + size, np.uint64)
                for k in mask:
                    seeds = (seeds + hashes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
                seeds = scramble(seeds)
                used = np.flatnonzero(accept(seeds, size, words.counts[owners]))
                window = (hashes[at[used, None] + np.arange(size)] >> np.uint64(33)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(seeds[used].view(np.int64)), part.column(0).take(pa.array(owners[used])),
                    pa.array((at - words.starts[owners])[used]),
                    pa.ListArray.from_arrays(np.arange(0, window.size + 1, size, np.int32), window.ravel()),
                ], names=["seed", "id", "place", "words"])


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each seed in the filter."""
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64), (seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Which of 2 ** ``FILTER_BITS`` places the benchmark's seeds take.

    The filter has this size whatever the benchmark's; a fuller one lets more rows through to the join.
    """
    places = F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS), F.expr(f"seed & {(1 << FILTER_BITS) - 1}L")))
    octets = (seeds.select(places.alias("place")).groupBy(F.expr("place div 8").alias("octet"))
              .agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("bits")).collect())
    packed = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for octet, bits in octets:
        packed[octet] = bits
    return packed


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of benchmark ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns a row per document and item that share a window: doc_id, item_id, n_windows (places in the document at
    which a shared window starts), first_word and last_word (place of the passage in the document) and
    n_replaced (fewest replaced words in a window).  Items shorter than a window must occur whole, without
    replacements; items of fewer than ``SHORTEST_ITEM`` words say too little and are left out.  Null texts share
    nothing.  Of items with equal text the one with the smallest item_id counts.
    """
    items = (items.where("text is not null").groupBy(F.col("text").cast("string").alias("text"))
             .agg(F.min("item_id").cast("long").alias("item_id")))
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    short = sorted(row[0] for row in items.select(n_words.alias("n")).where(
        f"n between {SHORTEST_ITEM} and {WINDOW - 1}").distinct().collect())
    schema = "seed long, id long, place long, words array<int>"
    wanted = materialize(items.select("item_id", "text").mapInArrow(
        lambda batches: _seeds(batches, short, lambda seeds, size, n: (size == WINDOW) | (n == size)), schema), "benchmark-seeds")
    known = _seed_filter(wanted)

    def in_filter(seeds: np.ndarray, size: int, n: np.ndarray) -> np.ndarray:
        first, second = _bits(seeds)
        found = (known[first >> 3] >> (first & 7).astype(np.uint8)) & 1 > 0
        found[found] = (known[second[found] >> 3] >> (second[found] & 7).astype(np.uint8)) & 1 > 0
        return found

    hits = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _seeds(batches, short, in_filter), schema)
    hits = hits.select("seed", F.col("id").alias("doc_id"), "place", F.col("words").alias("own"))
    pairs = hits.join(wanted.select("seed", F.col("id").alias("item_id"), "words"), "seed")
    replaced = F.size(F.filter(F.zip_with("own", "words", lambda a, b: a == b), lambda same: ~same))
    allowed = F.when(F.size("words") == WINDOW, MOST_REPLACED).otherwise(0)
    return (pairs.withColumn("replaced", replaced).where(F.col("replaced") <= allowed)
            .groupBy("doc_id", "item_id")
            .agg(F.count_distinct("place").alias("n_windows"), F.min("place").alias("first_word"),
                 F.max(F.col("place") + F.size("words") - 1).alias("last_word"), F.min("replaced").alias("n_replaced")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``, with all their columns."""
    return docs.join(find_passages(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
