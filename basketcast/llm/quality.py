"""Quality rules: does a document read like the trusted documents or like the raw corpus at large?

Fixed rules reject documents that are very short or mostly repeat themselves.  For the others, two multinomial
models over hashed n-grams say how likely each n-gram is in trusted documents and in the whole corpus.  The score of
a document is the mean log-likelihood ratio of its n-grams, so long and short documents compare.  The n-grams are
single words and pairs of neighbouring word shapes (``Ab,`` and ``Xy,`` have the same shape), which also tell
unseen words from mark-up, lists and shouting.

A few insults hardly change the mean over a long text.  A third model therefore says which words and word pairs mark
documents labelled toxic, and a document's toxicity is its highest sum over a short window.  Each of the two scores has a
threshold, set where good and bad or clean and toxic labelled documents part best, and every document has to pass both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.words import MIXERS, Words, scramble, shingles, split_words
from basketcast.session import materialize

BUCKETS = 1 << 16
TRUSTED_DOCUMENTS = 20_000
SCORE_BINS = 2000
FEWEST_WORDS = 50
WINDOW = 10
PRIOR_DOCUMENTS = 10
LEAST_TOXIC_RATIO = 1.5
MOST_REPEATED_PERCENT = 50
SHAPES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lm}\p{Lo}\p{Lt}\p{M}]+", "a"), (r"\p{N}+", "0"))


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, and of its pairs of neighbouring shapes at the place of the first word.

    The last word of a text is paired with the text's end.
    """
    shapes = words.distinct
    for pattern, letter in SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, letter)
    shape = Words(shapes, words.codes, words.ends).hashes()
    after = np.append(shape[1:], np.uint64(0))[:len(shape)]
    after[words.ends[words.counts > 0] - 1] = 0
    half = np.uint64(BUCKETS // 2)
    pairs = scramble(shape * MIXERS[0] + after * MIXERS[1]) % half + half
    return (scramble(words.hashes()) % half).astype(np.int64), pairs.astype(np.int64)


def _examples(labelled: DataFrame) -> np.ndarray:
    """The doc_ids of ``labelled`` in the order of a hash, at most ``TRUSTED_DOCUMENTS``."""
    rows = labelled.select(F.col("doc_id").cast("long")).dropna().distinct().orderBy(F.xxhash64("doc_id")).limit(TRUSTED_DOCUMENTS)
    return np.array([row[0] for row in rows.collect()], np.int64)


def ratio_table(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket, trusted documents against all of ``docs``.

    ``trusted`` holds doc_ids; at most ``TRUSTED_DOCUMENTS`` of them, in the order of a hash, shape the trusted model.
    All documents shape the raw one.
    """
    chosen = _examples(trusted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                words = split_words(part.column(1))
                good = np.isin(part.column(0).to_numpy(zero_copy_only=False), chosen)[words.owners]
                for buckets in _grams(words):
                    totals[0] += np.bincount(buckets, minlength=BUCKETS)
                    totals[1] += np.bincount(buckets[good], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_pydict({"bucket": used, "raw": totals[0][used], "good": totals[1][used]})

    counts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket")
              .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).collect())
    table = np.ones((2, BUCKETS))
    for row in counts:
        table[:, row["bucket"]] += row["raw"], row["good"]
    halves = table.reshape(2, 2, -1)  # words and shape pairs are distributions of their own
    likely = (halves / halves.sum(axis=2, keepdims=True)).reshape(2, BUCKETS)
    return np.log(likely[1] / likely[0]).astype(np.float32)


def _plain_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in small letters without punctuation, and of its pairs of neighbouring words."""
    plain = pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"[^\p{L}\p{M}\p{N}]+", ""))
    first = Words(plain, words.codes, words.ends).hashes()
    after = np.append(first[1:], np.uint64(0))[:len(first)]
    after[words.ends[words.counts > 0] - 1] = 0
    return first.view(np.int64), scramble(first * MIXERS[0] + after * MIXERS[1]).view(np.int64)


@dataclass
class ToxicWording:
    """How much more often n-grams stand in documents labelled toxic than in clean ones, as logarithms.

    ``ratios`` has three rows: for texts that are no examples, for the toxic and for the clean examples.  An example is left out
    of the counts that judge it, so that its own rare words say nothing about it.
    """

    grams: np.ndarray
    ratios: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray

    def highest(self, doc_ids: np.ndarray, words: Words) -> np.ndarray:
        """Highest sum of ratios over ``WINDOW`` neighbouring words of each text."""
        highest = np.zeros(len(words.ends))
        if not len(self.grams) or not len(words.codes):
            return highest
        kind = np.where(np.isin(doc_ids, self.toxic), 1, np.where(np.isin(doc_ids, self.clean), 2, 0))[words.owners]
        values = np.zeros(len(words.codes))
        for grams in _plain_grams(words):
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            found = np.flatnonzero(self.grams[at] == grams)
            values[found] = np.maximum(values[found], self.ratios[kind[found], at[found]])
        sums = np.append(0.0, np.cumsum(values))
        stops = np.minimum(np.arange(len(values)) + WINDOW, words.ends[words.owners])
        filled = words.counts > 0
        highest[filled] = np.maximum.reduceat(sums[stops] - sums[:-1], words.starts[filled])
        return highest


def toxic_wording(docs: DataFrame, labels: DataFrame) -> ToxicWording:
    """Learn toxic wording from ``docs`` with ``labels`` (doc_id, toxic): in how many examples of each kind does an n-gram stand?

    ``PRIOR_DOCUMENTS`` examples in which it is as common as everywhere are added, so rare n-grams say little.  N-grams with a
    ratio under ``LEAST_TOXIC_RATIO`` count nothing.
    """
    toxic = _examples(labels.where("toxic = 1"))
    clean = np.setdiff1d(_examples(labels.where("toxic = 0")), toxic)
    if not len(toxic) or not len(clean):
        return ToxicWording(np.zeros(0, np.int64), np.zeros((3, 0)), toxic, clean)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            bad = np.isin(ids, toxic)
            used = np.flatnonzero(bad | np.isin(ids, clean))
            for start in range(0, len(used), 500):
                rows = used[start:start + 500]
                words = split_words(batch.column(1).take(pa.array(rows)))
                seen = pd.DataFrame({"gram": np.concatenate(_plain_grams(words)), "row": np.tile(words.owners, 2)}).drop_duplicates()
                seen["toxic"] = bad[rows][seen["row"]].astype(np.int64)
                sums = seen.groupby("gram")["toxic"].agg(["sum", "size"])
                yield pa.RecordBatch.from_pydict({"gram": sums.index.to_numpy(), "toxic": sums["sum"].to_numpy(),
                                                  "clean": (sums["size"] - sums["sum"]).to_numpy()})

    share = len(toxic) / (len(toxic) + len(clean))
    prior = PRIOR_DOCUMENTS * share, PRIOR_DOCUMENTS * (1 - share)
    least = float(np.exp(LEAST_TOXIC_RATIO) * share / (1 - share))
    counts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") > 1) & (F.col("toxic") + prior[0] >= least * (F.greatest(F.col("clean") - 1, F.lit(0)) + prior[1])))
              .orderBy("gram").toArrow())
    bad, good = (counts.column(name).to_numpy().astype(np.float64) for name in ("toxic", "clean"))
    ratios = np.log([(a + prior[0]) / (b + prior[1]) for a, b in ((bad, good), (bad - 1, good), (bad, np.maximum(good - 1, 0)))])
    ratios -= np.log(share / (1 - share))
    return ToxicWording(counts.column("gram").to_numpy(), np.where(ratios >= LEAST_TOXIC_RATIO, ratios, 0), toxic, clean)


def measure(docs: DataFrame, ratios: np.ndarray, wording: ToxicWording) -> DataFrame:
    """Counts, score and toxicity of every row of ``docs`` (doc_id, text); a null text counts as empty and scores 0."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                words = split_words(part.column(1))
                toxicity = wording.highest(part.column(0).to_numpy(zero_copy_only=False), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, [*_measures(part.column(1), words, ratios), toxicity])],
                    names=["doc_id", *MEASURES, "toxicity"])

    types = ", ".join(f"{name} {'double' if name == 'score' else 'long'}" for name in MEASURES) + ", toxicity double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rate, f"doc_id long, {types}")


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")


def _measures(texts: pa.Array, words: Words, ratios: np.ndarray) -> list[np.ndarray]:
    def per_word(values: pa.Array) -> np.ndarray:
        return words.total(values.to_numpy(zero_copy_only=False).astype(np.int64))

    scores = np.append(0.0, np.cumsum(sum(ratios[buckets].astype(np.float64) for buckets in _grams(words))))
    score = (scores[words.ends] - scores[words.starts]) / np.maximum(words.counts, 1)
    return [words.counts, per_word(pc.utf8_length(words.distinct)),
            per_word(pc.count_substring_regex(words.distinct, "[#*$%&|<>]")),
            _repeated_lines(texts), _repeated_words(words), score]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = split.flatten().dictionary_encode()
    wordy = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy().astype(np.int64)
    owners = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    owners, codes = owners[wordy[codes]], codes[wordy[codes]]
    different = np.unique(owners * max(1, len(wordy)) + codes) // max(1, len(wordy))
    return np.bincount(owners, minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def _repeated_words(words: Words) -> np.ndarray:
    """Words in three-word windows that occur twice or more in their text, the first occurrence included."""
    windows, ends = shingles(words.hashes(), words.ends, 3)
    counts = np.diff(ends, prepend=0)
    owners = np.repeat(np.arange(len(ends)), counts)
    windows = scramble(windows + owners.astype(np.uint64) * MIXERS[4])
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.codes) + 2, bool)
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
        at = (words.starts[owners] + np.arange(len(windows)) - (ends - counts)[owners])[found]
        for k in range(3):
            covered[at + k] = True
    sums = np.append(0, np.cumsum(covered))
    return sums[words.ends] - sums[words.starts]


def threshold(scores: DataFrame, labels: DataFrame) -> float:
    """The score that best parts the good documents of ``labels`` (doc_id, good) from the bad ones, which score lower.

    Scores are counted in ``SCORE_BINS`` bins of equal width.  Of the best cuts in a row, the middle one is taken.
    Without labels of both kinds, or if no cut parts them, every score passes.
    """
    labelled = scores.join(labels.select(F.col("doc_id").cast("long"), "good").dropna()
                           .groupBy("doc_id").agg(F.min("good").alias("good")), "doc_id")
    low, high = labelled.agg(F.min("score"), F.max("score")).first()
    if low is None or low == high:
        return float("-inf")
    place = F.floor((F.col("score") - low) / (high - low) * (SCORE_BINS - 1)).cast("int")
    counts = np.zeros((2, SCORE_BINS))
    for row in labelled.groupBy("good", place.alias("bin")).count().collect():
        counts[int(row["good"]), row["bin"]] += row["count"]
    if not counts.sum(axis=1).all():
        return float("-inf")
    below = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    gain = below[0] - below[1]
    if gain.max() <= 0:
        return float("-inf")
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    cut = best[:np.argmax(np.append(np.diff(best) > 1, True)) + 1].mean() + 1
    return float(low + cut * (high - low) / (SCORE_BINS - 1))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure ``docs`` (doc_id, text) and decide on each row, with ``labels`` (doc_id, quality, toxic).

    Returns doc_id, the counts of ``MEASURES``, score, base_failed (too few words or mostly repeated ones) and kept.
    Documents labelled good and not toxic are the trusted ones; those labelled bad or toxic set the two thresholds.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0")
    scores = materialize(measure(docs, ratio_table(docs, trusted), toxic_wording(docs, labels)), "quality-scores")
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged, mildness = scores.where(~failed), -F.col("toxicity")
    limit = threshold(judged, labels.select("doc_id", (F.col("quality") > 0).alias("good")))
    mildest = threshold(judged.select("doc_id", mildness.alias("score")), labels.select("doc_id", (F.col("toxic") == 0).alias("good")))
    return scores.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= F.lit(limit)) & (mildness >= F.lit(mildest))).drop("toxicity")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    kept = judge_documents(docs, labels).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
