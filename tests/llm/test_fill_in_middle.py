"""Fill-in-the-middle texts against a version that cuts the whole text at once, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from basketcast.llm.fill_in_middle import fill_in_middle, fill_in_middle_digests, pack, place_of, read

TEXTS = [None, "", "a", "word", "two words", "já è 日本語 and 😀 more", "x<S>y", "line\nbreak\r\n\ttab", "<" * 9, "a" * 30000, "a b<P" * 4000, "'\x00'"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_and_digests(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "x", 3) for k in range(150)]
    docs = spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, form string, n int")
    want = sorted((expected(*row[:2]) for row in rows + [rows[5]]), key=lambda r: r[0])
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert [tuple(r)[:6] for r in fill_in_middle(docs).orderBy("doc_id").collect()] == want
    texts = {row[0]: row[1] or "" for row in rows}
    for got, row in zip(fill_in_middle_digests(docs).orderBy("doc_id").collect(), want):
        assert got.output_sha256 == hashlib.sha256(row[5].encode()).hexdigest()
        assert got.restored_sha256 == hashlib.sha256(texts[row[0]].encode()).hexdigest()


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert fill_in_middle(docs).first().n == 3
    assert fill_in_middle_digests(docs.where("doc_id = 1")).collect() == []


def test_frames_are_read_at_any_place():
    draw = random.Random(3)
    text = "".join(draw.choices("abé \n-😀", k=500))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    frames = pack(text, 7)
    assert frames[-1]["units"] == len(units) and len(frames) == -(-len(units) // 7)
    for unit in range(len(units) + 1):
        assert place_of(frames, unit) == len("".join(units[:unit]))
    for _ in range(200):
        start, end = sorted(draw.choices(range(len(text) + 1), k=2))
        assert "".join(read(frames, start, end)) == text[start:end]
