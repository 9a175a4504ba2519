"""Fill-in-the-middle training texts, made from texts stored in seekable compressed frames.

A text is cut into units: runs of the letters A-Z and a-z, and single other characters.  It is stored as zstandard frames that can be
read on their own, each with the number of units and characters up to its end.  To cut a text after a given unit only the
frame that holds the cut is unpacked; the parts are then written in their new order, frame by frame.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
FRAME_UNITS = 4096
PLAIN_FROM = 90  # of 100 draws, those from here on leave the text as it is
SUFFIX_FIRST = 20  # of 100 draws, those below put the suffix first
FRAMES = "array<struct<units: long, chars: long, data: binary>>"


def pack(text: str, frame_units: int = FRAME_UNITS) -> list[dict]:
    """Frames of ``text``, each with the units and characters of the text up to its end."""
    packer, frames, units = zstandard.ZstdCompressor(), [], 0
    for part in re.finditer(f"(?:[A-Za-z]++|[^A-Za-z]){{1,{frame_units}}}+", text):
        units += frame_units if part.end() < len(text) else len(UNIT.findall(part[0]))
        frames.append({"units": units, "chars": part.end(), "data": packer.compress(part[0].encode())})
    return frames


def unpack(frame: dict) -> str:
    return zstandard.ZstdDecompressor().decompress(frame["data"]).decode()


def place_of(frames: list[dict], unit: int) -> int:
    """Number of characters in the first ``unit`` units; unpacks one frame, or none if the cut is at its end."""
    if unit == 0:
        return 0
    number = bisect_left(frames, unit, key=lambda frame: frame["units"])
    if frames[number]["units"] == unit:
        return frames[number]["chars"]
    before = frames[number - 1] if number else {"units": 0, "chars": 0}
    last = next(islice(UNIT.finditer(unpack(frames[number])), unit - before["units"] - 1, None))
    return before["chars"] + last.end()


def read(frames: list[dict], start: int, end: int) -> Iterator[str]:
    """The characters from ``start`` to ``end``, frame by frame."""
    before = 0
    for frame in frames:
        if before < end and frame["chars"] > start:
            yield unpack(frame)[max(0, start - before):end - before]
        before = frame["chars"]


def reordered(frames: list[dict], form: str, first: int, second: int) -> Iterator[str]:
    """The text in its new form, cut after ``first`` and ``second`` characters."""
    end = frames[-1]["chars"] if frames else 0
    if form == "plain":
        return read(frames, 0, end)
    prefix, middle, suffix = read(frames, 0, first), read(frames, first, second), read(frames, second, end)
    if form == "spm":
        return chain([SUFFIX], suffix, [PREFIX], prefix, [MIDDLE], middle)
    return chain([PREFIX], prefix, [SUFFIX], suffix, [MIDDLE], middle)


def framed_texts(docs: DataFrame, frame_units: int = FRAME_UNITS) -> DataFrame:
    """doc_id, frames, number of units n, and whether the text has a marker, of every row of ``docs`` (doc_id, text)."""

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            frames = [pack(text, frame_units) for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([own[-1]["units"] if own else 0 for own in frames], pa.int64()),
                pa.array([any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) for text in texts]), pa.array(frames, kind)],
                names=["doc_id", "n", "marked", "frames"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack_all, f"doc_id long, n long, marked boolean, frames {FRAMES}")


def _draw(number: int, seed: int) -> Column:
    """One of the first eight draws of a document: eight digits of a hash of its id as a whole number."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Training text of every row of ``docs`` (doc_id, text): cut at two random places and put in another order.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (null if plain), output and output_sha256.  The form is plain, psm
    (prefix, suffix, middle) or spm (suffix, prefix, middle), with a marker before each part.  Null texts count as empty;
    empty texts and those that have a marker already stay plain.  The draws depend on ``seed`` and doc_id alone; repeated
    rows each give a row, and null ids draw as an id of no digits.
    """
    framed = materialize(framed_texts(docs), "text-frames")
    cuts = [_draw(k, seed) % (F.col("n") + 1) for k in (1, 2)]
    plain = (F.col("n") == 0) | F.col("marked") | (_draw(3, seed) % 100 >= PLAIN_FROM)
    form = F.when(plain, "plain").when(_draw(4, seed) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, form, first, second, frames in zip(*(column.to_pylist() for column in batch.columns)):
                at = [None, None] if form == "plain" else [place_of(frames, first), place_of(frames, second)]
                digest, parts = hashlib.sha256(), []
                for part in reordered(frames, form, *at):
                    digest.update(part.encode())
                    parts.append(part)
                rows.append((doc_id, n, form, at[0], at[1] and at[1] - at[0], "".join(parts), digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 7, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return framed.select("doc_id", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
                         "frames").mapInArrow(write, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                                     "output string, output_sha256 string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """Digests of every training text and of the text rebuilt from it, instead of the texts themselves."""
    return fill_in_middle(docs).withColumn(
        "restored_sha256", F.sha2(restored(F.col("output"), F.col("form")), 256)).drop("output")
