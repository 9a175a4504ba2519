"""Hard negatives for contrastive training, mined by the threshold algorithm.

Scores are inner products of whole numbers, so all comparisons are exact.  Every group of rows keeps one list per dimension,
sorted by the component.  An anchor reads each list from the end that its own component's sign favours, all lists to the
same depth, and looks up the full scores of the rows that it meets.  What the lists hold at that depth bounds the score of all
rows not met yet.  Reading stops once that bound falls strictly below the last wanted score of each window, or below the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.vectors import matrix, rows_at_once, search_places, sound_vectors
from basketcast.session import materialize

SCALE = 256
FIRST_DEPTH = 16
LARGEST = 2.0 ** 20  # components beyond this would give scores that a long can't hold
ANY = (-2 ** 62, 2 ** 62)


def read_lists(anchor: np.ndarray, rows: np.ndarray, lists: np.ndarray, fits: np.ndarray, windows: np.ndarray,
               wanted: int) -> np.ndarray:
    """Scores of the rows met before the anchor may stop, and the smallest whole number for all others.

    ``lists`` has the row numbers of each dimension in ascending order, ``fits`` says which rows are wanted at all, and
    each window is the lowest and highest score wanted.
    """
    n = len(rows)
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    scores, met = np.full(n, np.iinfo(np.int64).min), np.zeros(n, bool)
    start, depth = 0, min(FIRST_DEPTH, n)
    while True:
        new = np.zeros(n, bool)
        new[lists[up, n - depth:n - start]] = True
        new[lists[down, start:depth]] = True
        if depth == n:
            new[:] = True
        new &= ~met
        met |= new
        scores[new] = rows[new] @ anchor
        if depth == n:
            break
        bound = anchor[up] @ rows[lists[up, n - depth], up] + anchor[down] @ rows[lists[down, depth - 1], down]
        above = scores[fits & (scores > bound)]
        if all(bound < low or ((above >= low) & (above <= high)).sum() >= wanted for low, high in windows):
            break
        start, depth = depth, min(2 * depth, n)
    scores[~fits] = np.iinfo(np.int64).min
    return scores


def _search(same_label: bool, wanted: int, scale: int):
    """Function that finds the best ``wanted`` rows of each window of each anchor within one group of rows."""

    def whole(vectors: pa.ChunkedArray) -> np.ndarray:
        return np.floor(scale * matrix(vectors)).astype(np.int64)

    def search(table: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if table.num_rows and anchors.num_rows:
            rows, ids, labels = whole(table.column("vector")), table.column("vec_id").to_numpy(), table.column("label").to_numpy()
            lists = np.argsort(rows, axis=0).T
            for anchor, own, label, windows in zip(whole(anchors.column("vector")), anchors.column("vec_id").to_numpy(),
                                                   anchors.column("label").to_numpy(), anchors.column("windows").to_pylist()):
                fits = ((labels == label) == same_label) & (ids != own)
                scores = read_lists(anchor, rows, lists, fits, np.array([(w["low"], w["high"]) for w in windows]), wanted)
                for w in windows:
                    inside = np.flatnonzero(fits & (scores >= w["low"]) & (scores <= w["high"]))
                    best = inside[np.lexsort((ids[inside], -scores[inside]))[:wanted]]
                    out += [(own, w["positive_id"], w["positive_score"], i, s) for i, s in zip(ids[best], scores[best])]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(
            ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), zip(*out) if out else [[]] * 5)})

    return search


def _best(found: DataFrame, wanted: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: int = SCALE) -> DataFrame:
    """Rows of other labels that score nearly as high as the positives of each row that meets the condition ``anchors``.

    Components x of the vectors (vec_id, embedding, label) become floor(``scale`` * x); higher inner products with the anchor
    come first, then smaller ids.  An anchor's positives are its first ``positives`` other rows of the same label.  For each of them
    the first ``negatives`` rows of other labels that score ``least`` to ``most`` percent of it are returned: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.  Where fewer rows qualify, all of them are returned.  Rows
    without a label or with components beyond a million take no part; see ``sound_vectors`` for the others.
    """
    small = F.forall("embedding", lambda x: F.abs(x) < LARGEST)
    sound = materialize(sound_vectors(rows.where(F.col("label").isNotNull() & small).withColumn(
        "label", F.col("label").cast("long")), "label"), "vectors").withColumn("place", F.lit(0))
    asked, at_once = sound.where(anchors), rows_at_once(sound.count())

    def search(of: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        return search_places(sound, of, at_once, _search(same_label, wanted, scale),
                             "anchor_id long, positive_id long, positive_score long, vec_id long, score long")

    everything = F.struct(F.lit(ANY[0]).alias("low"), F.lit(ANY[1]).alias("high"), F.lit(None).cast("long").alias("positive_id"),
                          F.lit(None).cast("long").alias("positive_score"))
    close = _best(search(asked.withColumn("windows", F.array(everything)), True, positives), positives, "anchor_id")
    exact = F.col("score").cast("decimal(20,0)")
    windows = close.select(F.col("anchor_id").alias("vec_id"), F.struct(
        F.ceil(exact * least / 100).cast("long").alias("low"), F.floor(exact * most / 100).cast("long").alias("high"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).alias("window"))
    windows = materialize(windows.where("window.low <= window.high").groupBy("vec_id").agg(
        F.collect_list("window").alias("windows")), "score-windows")
    found = _best(search(asked.join(windows, "vec_id"), False, negatives), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
