"""Near-duplicate documents by an LSH forest, confirmed on full shingle sets.

A document is the set of its distinct shingles, five words long by default; two documents are linked if their sets share at least
80 % of their union.  Documents with equal sets are one from the start.  Min-hash signatures, read from 16
starting points, give 16 sorted orders.  Documents that stand together in an order because their signatures begin
alike form a region; the regions of longer common prefixes lie inside those of shorter ones.  In each region every
document is compared with one common partner, and those with the most regions in common come first.  Documents
that are already connected need no further comparison, so a region of very many near copies takes about one
comparison per document.  Small regions then have all their unconnected pairs compared; large ones see a few rounds
with other partners.  Where a region stays crowded, as with documents that share one long passage, it is sorted anew in many more orders
whose common prefixes are longer, and longer again where that still leaves a crowd.  Those neighbours of different components whose
signatures agree well enough are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.components import connect
from basketcast.llm.vectors import search_places
from basketcast.llm.words import MIXERS, Words, scramble, shingles, split_words
from basketcast.session import materialize

SHINGLE = 5
SHARED_PERCENT = 80
TREES = 16
DEPTHS = (4, 8)
HASHES = TREES * DEPTHS[0]
DEEPER = (8, 16)  # lengths of the prefixes in crowded regions, in steps of eight
MISSED = 0.0002  # chance that two documents at SHARED_PERCENT share no region
ROUNDS = 3
SALTS = 3
SMALL_REGION = 16
BLOCK = 500
MARKS = 512  # values of a signature that tells neighbours in crowded regions, a byte each
AGREEING = 377  # of these agree for all but about one in 6000 pairs at SHARED_PERCENT
CROWD = 500
AT_ONCE = 20_000


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has its whole sequence as one shingle."""
    hashes = words.hashes()
    values, ends = shingles(hashes, words.ends, size)
    sets = [np.unique(part) for part in np.split(values, ends[:-1])] if len(ends) else []
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        own = hashes[words.starts[i]:words.ends[i]]
        sets[i] = scramble(np.array([(own * MIXERS[:len(own)]).sum() + np.uint64(len(own))], np.uint64))
    return sets


def signatures(sets: list[np.ndarray], hashes: int = HASHES) -> np.ndarray:
    """Min-hash signatures, one row per set; an empty set gets zeros."""
    out = np.zeros((len(sets), hashes), np.uint64)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        values = np.concatenate([sets[i] for i in filled])
        starts = np.append(0, np.cumsum([len(sets[i]) for i in filled])[:-1])
        factors = scramble(np.arange(1, 2 * hashes + 1, dtype=np.uint64)) | np.uint64(1)
        for k in range(hashes):
            out[filled, k] = np.minimum.reduceat((values ^ factors[k]) * factors[hashes + k], starts)
    return out


def _regions(signature: np.ndarray) -> np.ndarray:
    """Numbers of the regions that each signature is in, one per tree and depth."""
    columns = []
    for tree in range(TREES):
        for depth in DEPTHS:
            part = signature.take(range(DEPTHS[0] * tree, DEPTHS[0] * tree + depth), axis=1, mode="wrap")
            key = np.full(len(part), 1000 * tree + depth, np.uint64)
            for k in range(depth):
                key = scramble(key + part[:, k])
            columns.append(key)
    return np.stack(columns, axis=1)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set (null if empty) and regions of every row of ``docs``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sets = shingle_sets(split_words(part.column(1), lower=True), size)
                keys = _regions(signatures(sets)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([f"{scramble(s).sum():x}-{scramble(s * MIXERS[0]).sum():x}-{len(s)}" if len(s) else None
                              for s in sets], pa.string()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], np.int32), keys.ravel()),
                ], names=["doc_id", "n_shingles", "digest", "regions"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        features, "doc_id long, n_shingles long, digest string, regions array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Those ``pairs`` (doc, partner) whose full sets are similar enough, as (a, b).

    A partner's text goes once to every ``BLOCK`` or so of the documents it is compared with.
    """
    blocks = pairs.groupBy("partner").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    placed = pairs.join(blocks, "partner").select(
        "partner", F.pmod(F.xxhash64("doc"), "n_blocks").alias("block"), F.lit(1).alias("role"), F.col("doc").alias("doc_id"))
    partners = blocks.select("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block"),
                             F.lit(0).alias("role"), F.col("partner").alias("doc_id"))
    rows = (placed.unionByName(partners).join(texts, "doc_id").select("partner", "block", "role", "doc_id", "text")
            .repartition("partner", "block").sortWithinPartitions("partner", "block", "role"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partner = np.zeros(0, np.uint64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sets = shingle_sets(split_words(part.column("text"), lower=True), size)
                similar = []
                for role, own in zip(part.column("role").to_pylist(), sets):
                    if role == 0:
                        partner = own
                    at = np.searchsorted(partner, own)
                    shared = int((partner[np.minimum(at, len(partner) - 1)] == own).sum())
                    similar.append(role == 1 and 100 * shared >= SHARED_PERCENT * (len(own) + len(partner) - shared))
                yield part.select(["doc_id", "partner"]).filter(pa.array(similar, pa.bool_())).rename_columns(["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _unconnected(crowds: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (region, doc, root, small) of the regions whose documents are not all connected yet."""
    known = (crowds.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
             .select("region", "doc", F.coalesce("root", "doc").alias("root")))
    mixed = known.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    return known.join(mixed.where("low < high").select("region", (F.col("n") <= SMALL_REGION).alias("small")), "region")


def _with_common_partner(crowds: DataFrame, turn: int) -> DataFrame:
    """Pairs (doc, partner): every document with up to ``SALTS`` partners that its regions name for all their members."""
    picks = F.array(*(F.struct(F.lit(salt).alias("salt"), F.min_by(F.struct("doc", "root"), F.xxhash64("doc", F.lit(
        SALTS * turn + salt))).alias("p")) for salt in range(SALTS if turn else 1)))
    named = crowds.groupBy("region").agg(picks.alias("picks"))
    met = (crowds.join(named, "region").select("doc", "root", F.explode("picks").alias("pick")).where("root <> pick.p.root")
           .groupBy("doc", "pick.salt", F.col("pick.p.doc").alias("partner")).count())
    return (met.groupBy("doc", "salt").agg(F.max_by("partner", F.struct("count", "partner")).alias("partner"))
            .select("doc", "partner").distinct())


def _all_unconnected(crowds: DataFrame) -> DataFrame:
    """All pairs (doc, partner) that share a region and are not connected.

    One of the two is always outside the region's largest component, and only such documents are paired with the others.
    """
    sizes = crowds.groupBy("region", "root").count()
    main = sizes.groupBy("region").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    minor = crowds.join(main, "region").where("root <> main").select(
        "region", F.col("doc").alias("partner"), F.col("root").alias("other"), "main")
    return (crowds.join(minor, "region").where("root <> other and (root = main or doc < partner)")
            .select("doc", "partner").distinct())


def _orders(depth: int) -> int:
    """Sorted orders it takes to miss a link no more than ``MISSED`` when neighbours must have ``depth`` equal first values."""
    return ceil(log(MISSED) / log(1 - (SHARED_PERCENT / 100) ** depth))


def neighbours(marks: np.ndarray, roots: np.ndarray, crowd: int = CROWD) -> dict[tuple[int, int], int]:
    """Pairs of rows of ``marks`` (a signature each) from different components that agree well enough to be a link, with
    the number of values that agree.

    Rows are sorted by ever other values of their signatures.  In each order those with a common prefix are neighbours; where more
    than ``crowd`` rows have one, only longer prefixes count.
    """
    draw, found = np.random.default_rng(4), {}

    def compare(rows: np.ndarray) -> None:
        """Compare the rows outside the largest component with all others."""
        names, own, counts = np.unique(roots[rows], return_inverse=True, return_counts=True)
        for row in rows[own != counts.argmax()] if len(names) > 1 else ():
            agreeing = (marks[rows] == marks[row]).sum(axis=1)
            near = (agreeing >= AGREEING) & (roots[rows] != roots[row])
            found.update(((min(row, other), max(row, other)), n) for other, n in zip(rows[near].tolist(), agreeing[near].tolist()))

    open_rows = np.arange(len(marks))
    for depth in (0, *DEEPER):
        crowded = []
        for _ in range(_orders(depth) if depth else 1):
            prefix = np.ascontiguousarray(marks[open_rows][:, draw.permutation(MARKS)[:depth]])
            group = np.unique(prefix.view(np.uint64), axis=0, return_inverse=True)[1] if depth else np.zeros(len(open_rows), int)
            order = np.argsort(group, kind="stable")
            for part in np.split(open_rows[order], np.flatnonzero(np.diff(group[order])) + 1):
                if len(part) > crowd and depth != DEEPER[-1]:
                    crowded.append(part)
                elif len(part) > 1:
                    compare(part)
        if not crowded:
            break
        open_rows = np.unique(np.concatenate(crowded))
    return found


def _in_crowds(crowds: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Pairs (doc, partner, agreeing) to compare in regions that stay crowded.

    Documents of one crowd mostly share many regions; a pair comes from the first region that both are in, and from no other.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                values = signatures(shingle_sets(split_words(part.column(1), lower=True), size), MARKS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([row.tobytes() for row in scramble(values).astype(np.uint8)],
                                                                           pa.binary())], names=["doc", "marks"])

    def search(rows: pa.Table, others: pa.Table) -> pa.Table:
        both = pa.concat_tables([rows, others.select(rows.column_names)])
        docs, first = np.unique(both.column("vec_id").to_numpy(), return_index=True)
        marks = np.frombuffer(b"".join(both.column("marks").to_pylist()), np.uint8).reshape(-1, MARKS)[first]
        place, own = both.column("place")[0].as_py(), [set(regions) for regions in both.column("regions").take(first).to_pylist()]
        found = {(a, b): n for (a, b), n in neighbours(marks, both.column("root").to_numpy()[first]).items()
                 if min(own[a] & own[b]) == place}
        ends = np.array(list(found), int).reshape(-1, 2)
        return pa.table({"doc": docs[ends[:, 0]], "partner": docs[ends[:, 1]], "agreeing": pa.array(found.values(), pa.int64())})

    marked = texts.join(crowds.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        "doc_id", "text").mapInArrow(mark, "doc long, marks binary")
    regions = crowds.groupBy("doc").agg(F.collect_set("region").alias("regions"))  # at most one per tree and depth
    rows = materialize(crowds.join(marked.join(regions, "doc"), "doc").select(
        F.col("region").alias("place"), F.col("doc").alias("vec_id"), "root", "marks", "regions"), "crowded-regions")
    return search_places(rows, rows, AT_ONCE, search, "doc long, partner long, agreeing long", AT_ONCE).distinct()


def _closest(pairs: DataFrame) -> DataFrame:
    """Of all pairs of each document only the one that agrees best: most documents find their component through it."""
    both = pairs.unionByName(pairs.select(F.col("partner").alias("doc"), F.col("doc").alias("partner"), "agreeing"))
    best = both.groupBy("doc").agg(F.max_by("partner", F.struct("agreeing", "partner")).alias("partner"))
    return best.select(F.least("doc", "partner").alias("doc"), F.greatest("doc", "partner").alias("partner")).distinct()


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (doc, partner) whose ends are not connected yet."""
    for end in ("doc", "partner"):
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    return pairs.where(F.coalesce("doc_root", "doc") != F.coalesce("partner_root", "partner")).select("doc", "partner")


def _join_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after new ``links`` (a, b): only the components that they touch are connected anew."""
    def root_of(end: str) -> DataFrame:
        return roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))

    named = links.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left").select(
        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    joined = connect(named)
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left").select(
        "node", F.coalesce("new", "root").alias("root"))
    return materialize(moved.unionByName(joined.join(roots, "node", "left_anti")), "components")


def near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Group ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept, one row per row of ``docs``.

    Texts are compared by their shingles of ``size`` words, at most five.

    ``component_id`` is the smallest doc_id that links lead to, and only that document is kept.  A text without
    words is linked with nothing and kept.  Rows that repeat a doc_id count as versions of one document.
    """
    described = materialize(describe(docs, size), "shingle-regions")
    firsts = described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    own = described.join(firsts, "digest").where("doc_id = first").select("doc_id", "regions").dropDuplicates(["doc_id"])
    members = own.select(F.explode("regions").alias("region"), F.col("doc_id").alias("doc"))
    crowded = members.groupBy("region").count().where("count > 1").select("region")
    crowds = materialize(members.join(crowded, "region"), "regions")
    texts = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(crowds.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "compared-texts")

    roots = crowds.select(F.col("doc").alias("node"), F.col("doc").alias("root")).limit(0)

    def linked(pairs: DataFrame) -> DataFrame:
        """``roots`` after those of ``pairs`` that are similar enough were connected."""
        return _join_components(roots, materialize(_confirm(materialize(pairs, "compared-pairs"), texts, size), "links"))

    for turn in range(ROUNDS + 1):
        crowds = materialize(_unconnected(crowds, roots), "open-regions")
        if crowds.isEmpty():
            break
        large = crowds if turn == 0 else crowds.where("not small")
        pairs = _all_unconnected(crowds.where("small") if turn > 0 else crowds.limit(0))
        if turn < ROUNDS:
            pairs = pairs.unionByName(_with_common_partner(large, turn)).distinct()
        else:
            crowded = materialize(_in_crowds(large, texts, size), "crowded-pairs")
            roots = linked(_closest(crowded))
            pairs = pairs.unionByName(_apart(crowded, roots)).distinct()
        roots = linked(pairs)
        crowds = large.select("region", "doc")

    by_digest = firsts.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("root", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Keep one document of every group of near duplicates, with all columns of ``docs``."""
    kept = near_duplicates(docs, size).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
