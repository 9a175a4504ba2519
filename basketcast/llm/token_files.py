"""Token ids of documents, stored in files of patched frame-of-reference blocks.

A file holds the ids of many documents one after the other, cut into blocks of 4,096 ids.  A block stores
its smallest id, the distance of every id from it packed at one width, and a list of exceptions for the
distances that need more bits.  The width is that of the percentile of the block's distances that makes the
block smallest.  A footer lists where each block starts and which ids belong to which document, so any
range of ids can be read without decoding the rest.

    file    := block* footer length-of-footer(uint64) "PFOR0001"
    block   := minimum width n-exceptions (uint32 each) packed-words(uint32*)
               exception-positions(uint16*) exception-high-bits(uint32*)
    footer  := n-blocks n-documents n-ids (uint64 each) block-starts(uint64*) document-ids(int64*)
               document-ends(uint64*)

All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.files import new_file, one_file_per_task, open_file
from basketcast.session import new_work_dir

BLOCK = 4096
LANES = 128
MAGIC = b"PFOR0001"
PERCENTILES = (75, 90, 95, 98, 100)
FILE_IDS = 32_000_000
READ_IDS = 1_000_000
END = "\n"
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED_WORD = 1000


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    This needs a tokenizer that drops white space, so that the ids of a text are those of its words in order;
    any other one is refused.  Words repeat far more often than texts do, which makes a look-up cheaper than
    encoding again.  The first ``REMEMBERED_WORDS`` words stay in memory, later ones only while their texts
    are encoded.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        whole = self._plain("Two  words, \nor 3.")
        if whole != [x for word in ("Two", "words,", "or", "3.") for x in self._plain(word)]:
            raise ValueError(f"{tokenizer_path} encodes words differently inside a text")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = [b for b in range(256) if b not in printable]
        self.byte_letters = {b: chr(256 + k) for k, b in enumerate(others)}
        self.letters_alone = self._plain("Élève.") == self._letters("Élève") + self._letters(".")
        self.known = {END: 0}
        self.ids = np.full(1 << 16, end_id, np.uint32)
        self.ends = np.ones(1 << 16, np.int64)
        self.ends[0] = 0

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """Ids of one run of letters or marks by the tokenizer's model, which reads bytes as letters."""
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.byte_letters)
        return [token.id for token in self.model.tokenize(word)]

    def _word(self, word: str) -> list[int]:
        """Ids of a word; letters with at most one mark behind them take the short way if it is exact."""
        letters, mark = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
        if (self.letters_alone and letters.isalpha() and "Σ" not in letters and "İ" not in letters
                and is_normalized("NFC", letters)):
            return self._letters(letters) + (self._letters(mark) if mark else [])
        return self._plain(word)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and append their ids to the remembered ones."""
        lists = list(map(self._word, words))
        first, used = len(self.known), int(self.ends[len(self.known)])
        ends = used + np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        while len(words) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(words) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        if len(words):
            self.ids[used:ends[-1]] = np.fromiter(chain.from_iterable(lists), np.uint32, ends[-1] - used)
        self.ends[first + 1:first + 1 + len(words)] = ends
        self.known.update(zip(words, range(first, first + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: empty), each closed by the end id, and the number of ids of each text."""
        blank = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(pc.binary_join_element_wise(blank, END, " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.known]
        self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        picked = coded.indices.to_numpy()
        counts = lengths[picked]
        ends = np.cumsum(counts)
        at = np.repeat(starts[picked] - ends + counts, counts)
        at += np.arange(len(at))
        if len(self.known) > REMEMBERED_WORDS or max(map(len, new), default=0) > LONGEST_REMEMBERED_WORD:
            for word in new:
                del self.known[word]
        text_ends = ends[split.offsets.to_numpy()[1:] - split.offsets[0].as_py() - 1]
        return self.ids[at], np.diff(text_ends, prepend=0)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack blocks of ``BLOCK`` values of at most ``width`` bits into ``width`` * ``LANES`` 32-bit words each."""
    rows = values.reshape(len(values), 32, LANES)
    words = np.zeros((len(values), width, LANES), np.uint32)
    for row in range(32 if width else 0):
        word, shift = divmod(row * width, 32)
        words[:, word] |= rows[:, row] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= rows[:, row] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """Inverse of ``pack``."""
    words = words.reshape(len(words), width, LANES)
    rows = np.zeros((len(words), 32, LANES), np.uint32)
    for row in range(32 if width else 0):
        word, shift = divmod(row * width, 32)
        rows[:, row] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            rows[:, row] |= words[:, word + 1] << np.uint32(32 - shift)
    rows &= np.uint32((1 << width) - 1)
    return rows.reshape(len(words), BLOCK)


def _widths(distances: np.ndarray) -> np.ndarray:
    """Per block, the bit width at one of ``PERCENTILES`` that takes the fewest bytes with its exceptions."""
    at = np.array([min(BLOCK - 1, BLOCK * p // 100) for p in PERCENTILES])
    ordered = np.sort(distances, axis=1)[:, at]
    widths = np.ceil(np.log2(ordered.astype(np.float64) + 1)).astype(np.int64)
    sizes = widths * (BLOCK // 8) + 6 * (BLOCK - 1 - at)
    return widths[np.arange(len(widths)), sizes.argmin(axis=1)]


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode whole blocks of ids."""
    blocks = ids.astype(np.uint32, copy=False).reshape(-1, BLOCK)
    if not len(blocks):
        return []
    minimum = blocks.min(axis=1)
    distances = blocks - minimum[:, None]
    widths = _widths(distances)
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        group = distances[chosen]
        packed = pack(group & np.uint32((1 << width) - 1), width)
        owner, where = np.divmod(np.flatnonzero(group.ravel() > np.uint32((1 << width) - 1)), BLOCK)
        high = (group[owner, where] >> np.uint32(width)).astype("<u4")
        cuts = np.searchsorted(owner, np.arange(len(chosen) + 1))
        for k, block in enumerate(chosen):
            part = slice(cuts[k], cuts[k + 1])
            head = np.array([minimum[block], width, cuts[k + 1] - cuts[k]], "<u4")
            out[block] = b"".join([head.tobytes(), packed[k].astype("<u4").tobytes(),
                                   where[part].astype("<u2").tobytes(), high[part].tobytes()])
    return out


def decode_blocks(blocks: list[memoryview]) -> np.ndarray:
    """Decode blocks to their ids, all blocks of one width together."""
    heads = np.array([np.frombuffer(block, "<u4", 3) for block in blocks], np.int64).reshape(-1, 3)
    out = np.empty((len(blocks), BLOCK), np.uint32)
    for width in np.unique(heads[:, 1]).tolist():
        chosen = np.flatnonzero(heads[:, 1] == width)
        out[chosen] = unpack(np.stack([np.frombuffer(blocks[k], "<u4", width * LANES, 12) for k in chosen]), width)
    for k, (_, width, n) in enumerate(heads.tolist()):
        at = 12 + 4 * width * LANES
        where = np.frombuffer(blocks[k], "<u2", n, at)
        out[k, where] |= np.frombuffer(blocks[k], "<u4", n, at + 2 * n) << np.uint32(width)
    out += heads[:, :1].astype(np.uint32)
    return out.astype("<u4", copy=False).ravel()


class TokenFileWriter:
    """Writes documents' ids to one open stream; ``close`` adds the footer."""

    def __init__(self, stream):
        self.stream = stream
        self.rest = np.zeros(0, np.uint32)
        self.written = self.n_ids = 0
        self.starts: list[int] = []
        self.doc_ids: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []

    def _blocks(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids):
            self.starts.append(self.written)
            self.stream.write(block)
            self.written += len(block)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.ends.append(self.n_ids + np.cumsum(lengths))
        self.n_ids += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        step = 64 * BLOCK
        for start in range(0, whole, step):
            self._blocks(ids[start:min(start + step, whole)])
        self.rest = ids[whole:]

    def close(self) -> None:
        if len(self.rest):
            self._blocks(np.pad(self.rest, (0, BLOCK - len(self.rest)), mode="edge"))
        doc_ids = np.concatenate(self.doc_ids) if self.doc_ids else np.zeros(0)
        ends = np.concatenate(self.ends) if self.ends else np.zeros(0)
        footer = b"".join([np.array([len(self.starts), len(doc_ids), self.n_ids], "<u8").tobytes(),
                           np.array(self.starts, "<u8").tobytes(), doc_ids.astype("<i8").tobytes(),
                           ends.astype("<u8").tobytes()])
        self.stream.write(footer + np.array([len(footer)], "<u8").tobytes() + MAGIC)


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        length, magic = np.frombuffer(source.read_at(16, size - 16), "<u8", 1)[0], source.read_at(8, size - 8)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.data_end = size - 16 - int(length)
        footer = source.read_at(int(length), self.data_end)
        n_blocks, n_docs, self.n_ids = (int(x) for x in np.frombuffer(footer, "<u8", 3))
        self.starts = np.append(np.frombuffer(footer, "<u8", n_blocks, 24).astype(np.int64), self.data_end)
        self.doc_ids = np.frombuffer(footer, "<i8", n_docs, 24 + 8 * n_blocks)
        self.ends = np.frombuffer(footer, "<u8", n_docs, 24 + 8 * (n_blocks + n_docs)).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive), decoding only the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        base = int(self.starts[first])
        data = memoryview(self.source.read_at(int(self.starts[last + 1]) - base, base))
        cuts = (self.starts[first:last + 2] - base).tolist()
        ids = decode_blocks([data[a:b] for a, b in zip(cuts, cuts[1:])])
        return ids[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and store the ids in ``out_dir``.

    Returns the stored list of files: shard (ascending in doc_id order), file, n_docs, n_ids.  A null or
    empty text has only the end id.  Rows that repeat a doc_id are all written, ordered by text.  An empty
    input gives no files.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = None, TaskContext.get().partitionId() << 24
        batches = iter(batches)
        batch = next(batches, None)
        while batch is not None:
            encoder = encoder or WordEncoder(tokenizer_path, end_id)
            with new_file(out_dir, ".pfor") as (uri, stream):
                writer = TokenFileWriter(stream)
                while batch is not None and writer.n_ids < FILE_IDS:
                    for start in range(0, batch.num_rows, 1000):
                        part = batch.slice(start, 1000)
                        ids, lengths = encoder.encode(part.column(1))
                        writer.add(part.column(0).to_numpy(zero_copy_only=False), ids, lengths)
                    batch = next(batches, None)
                writer.close()
            yield pa.RecordBatch.from_pydict({
                "shard": [shard], "file": [uri], "n_docs": [sum(map(len, writer.doc_ids))], "n_ids": [writer.n_ids]})
            shard += 1

    files = ordered.mapInArrow(write, "shard long, file string, n_docs long, n_ids long")
    path = new_work_dir(docs.sparkSession, "token-file-list")
    files.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Read stored token files back: doc_id, start (ids of all documents before it), ids (uint32, little-endian)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("shard", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as source:
                    shard = TokenFile(source)
                    starts = np.concatenate([[0], shard.ends[:-1]]) if len(shard.ends) else shard.ends
                    doc = 0
                    while doc < len(starts):
                        stop = max(doc + 1, int(np.searchsorted(shard.ends, starts[doc] + READ_IDS, "right")))
                        ids = shard.read(int(starts[doc]), int(shard.ends[stop - 1]))
                        offsets = np.append(starts[doc:stop], shard.ends[stop - 1]) - starts[doc]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(shard.doc_ids[doc:stop]), pa.array(row["first"] + starts[doc:stop]),
                            pa.Array.from_buffers(pa.binary(), stop - doc, [
                                None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)]),
                        ], names=["doc_id", "start", "ids"])
                        doc = stop

    return one_file_per_task(placed, "shard").mapInArrow(read, "doc_id long, start long, ids binary")


def token_index(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as token files, read them back and describe each document's ids.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32 (unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers).
    """
    stored = read_token_files(write_token_files(docs, tokenizer_path, out_dir, end_id))
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
