"""Corpus operators against brute-force versions on small, made-up rows with odd cases among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from basketcast.llm.decontamination import find_passages
from basketcast.llm.main_text import MARKED, MARKED_WEIGHT, extract_texts, page_text
from basketcast.llm.mixing import mix_summary, mixed_documents, split_quotas
from basketcast.llm.near_duplicates import MARKS, _confirm, drop_near_duplicates, near_duplicates, neighbours
from basketcast.llm.personal_data import labeler_likelihoods, personal_data_report
from basketcast.llm.quality import judge_documents
from basketcast.llm.repeated_passages import exact_copies, repeat_report
from basketcast.llm.token_files import BLOCK, decode_blocks, encode_blocks, token_index
from basketcast.llm.url_rules import judge_addresses
from basketcast.llm.warc_files import archive_pages

SCHEMA = "doc_id long, text string, source string, lang string, seed string, block long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: unrelated ones, edited and exact copies, empty, null, one-word, repetitive and very long ones."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeiourst", k=draw.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 150))) for _ in range(12)]
    for base in texts[:3]:
        for _ in range(6):
            own = base.split(" ")
            own[draw.randrange(len(own))] = "changed"
            texts.append("\n".join([" ".join(own[:30]), " ".join(own[30:])]))
    passage = " ".join(draw.choices(vocabulary, k=20))
    texts += [texts[4], texts[4].upper(), f"{texts[5][:90]} {passage} {texts[6][-80:]}", f"new start {passage}", None, "", " \n ", "one",
              "ONE", "aaaa" * 60, "aaaa" * 50, "a b " * 80, "é" * 70 + "x", " ".join(draw.choices(vocabulary, k=9000))]
    return [(k, t, [None, "web", "books"][k % 3], "en", "x", k) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeats_match_brute_force(docs, rows):
    got = {r.doc_id: tuple(r)[1:] for r in repeat_report(docs).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows)
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(x for x, y in zip(data, gone) if not y)
        assert got[doc_id] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_copies_need_every_text_of_a_document(spark):
    long, other = "some words that are long enough to be a passage " * 2, "quite another text with as many words as it needs " * 2
    docs = spark.createDataFrame([(1, long), (1, long), (2, long), (3, long), (3, other), (4, "short"), (5, "short"), (6, None),
                                  (None, long)], "doc_id int, text string")
    assert [tuple(r) for r in exact_copies(docs.where("doc_id is not null")).collect()] == [(2, 0, len(long))]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeat_report(docs.where("doc_id is null or doc_id <> 3")).collect()}
    assert got == {1: (0, 0), 2: (len(long), 1), 4: (0, 0), 5: (0, 0), 6: (0, 0), None: (0, 0)}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(docs, rows, size):
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    root = {d: d for d in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, size).collect()}
    assert got == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}
    kept = drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_documents_with_a_common_passage_are_parted_by_longer_prefixes(spark, monkeypatch):
    # invented texts: all share half of their words, and each has one near copy
    compared = []

    def count(pairs, texts, size):
        compared.append(pairs.count())
        return _confirm(pairs, texts, size)

    monkeypatch.setattr("basketcast.llm.near_duplicates._confirm", count)
    draw = random.Random(11)
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [f"{passage} {' '.join(f'w{draw.randrange(10**6)}' for _ in range(60))}" for _ in range(400)]
    docs = spark.createDataFrame([(k, texts[k % 400] + " end" * (k // 400)) for k in range(800)], "doc_id int, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {k: k % 400 for k in range(800)}
    assert sum(compared) < 20 * 800  # of 319,600 pairs


def test_token_files_round_trip(docs, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = {r.doc_id: tuple(r)[1:] for r in token_index(docs, path, scratch).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32 - 1])
def test_blocks_round_trip(top):
    ids = np.random.default_rng(top % 97).integers(0, top, 3 * BLOCK, dtype=np.uint32)
    ids[::700] = top
    assert (decode_blocks([memoryview(b) for b in encode_blocks(ids)]) == ids).all()


def test_personal_data_matches_plain_patterns(spark):
    # invented personal data; the card numbers are well-known test numbers
    texts = ["mail a.b@c.example or x_y@d.e_z@f.gh now", "call +1 (269) 555-3296 4111111111111111 today", "4111 1111 1111 1111, 1.2.3.4.5.6.7.8",
             "é 10.0.0.256 +49 30 123456", "a" * 5000 + "@", "1" * 3000, None, "", "5500-0000-0000-0004 a@b.c."]
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(x) for x in re.sub("[^0-9]", "", value)]
        doubled = [x * (1 + k % 2) for k, x in enumerate(reversed(digits))]
        return {"email": True, "phone": 8 <= len(digits) <= 15, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")),
                "card": 16 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0}[kind]

    got = {r.doc_id: r for r in personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for k, text in enumerate(texts):
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, p in kinds.items() for m in re.finditer(p, text or "") if valid(kind, m[0])]
        assert got[k].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(filter(None, spans)) <= set(got[k].spans.split(","))


def test_reliable_labelers_outweigh_others():
    likely = labeler_likelihoods([((1, 1, 1, 0), 90), ((-1, -1, -1, 0), 90), ((1, 1, -1, 0), 5)])
    assert likely[1, 1, 1, 0] > 0.9 > 0.1 > likely[-1, -1, -1, 0]


def test_passages_are_found_despite_replaced_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [f"x {item.title()}, y", item.replace("three", "3").replace("nine", "9"), item.replace(" ", " z "), None, "", "short item of six words here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, item), (3, "item of six words here"), (4, None), (5, "one two")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.n_replaced for r in find_passages(docs, items).collect()}
    assert got == {(0, 1): 0, (1, 1): 2, (5, 3): 0}


def test_mix_reaches_its_targets(docs, rows):
    got = mix_summary(docs).collect()
    assert [(r.doc_id, r.size) for r in sorted(got)] == [(d, len(words(t))) for d, t, *_ in rows]
    assert sum({r.target for r in got}) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(r.taken <= 2 * r.size for r in got) and sorted(got) == sorted(mix_summary(docs).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(r.taken for r in got)


def test_shards_share_the_quotas(spark):
    got = split_quotas(spark.createDataFrame([(1, 100), (2, 7), (3, 0)], "source_no int, blocks long"), levels=2).collect()
    assert {s: sum(r.blocks for r in got if r.source_no == s) for s in (1, 2)} == {1: 100, 2: 7}
    assert {sum(r.blocks for r in got if r.shard == k) for k in range(4)} <= {26, 27}


def test_quality_counts_and_verdict(spark):
    draw = random.Random(3)
    plain = [" ".join(draw.choices(["the", "old", "house", "stood", "near", "a", "river", "under", "tall", "trees"], k=80)) for _ in range(30)]
    noisy = [text.replace(" ", "&&& ").upper() for text in plain[:15]]
    texts = [*plain, *noisy, None, "a b c a b c\na b c a b c", "few words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k < 30), 0) for k in [*range(10), *range(30, 38)]], "doc_id int, quality int, toxic int")
    got = {r.doc_id: r for r in judge_documents(docs, labels).collect()}
    row = got[46]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (12, 12, 0, 1, 12, True)
    judged = [k for k in range(45) if not got[k].base_failed]
    assert judged and all(got[k].kept == (k < 30) for k in judged)
    assert not got[45].kept and got[45].n_words == 0


def test_few_insults_in_a_long_text_are_enough(spark):
    # invented texts; labels and insults are made up for the test
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeiourst", k=5)) for _ in range(100)]
    texts = [draw.choices(vocabulary, k=300) for _ in range(120)]
    for k in range(0, 120, 3):
        texts[k][draw.randrange(300)] = draw.choice(["Nitwit!", "nitwit,", "nitwit"])
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id int, text string")
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(90)], "doc_id int, quality int, toxic int")
    got = judge_documents(docs, labels).where("not base_failed").collect()
    assert {r.doc_id for r in got if r.kept} == {k for k in range(120) if k % 3}


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/x y", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>"), (5, "u", "a\r\n\r\nb" * 9000)]
    got = {r.page_id: tuple(r)[1:] for r in archive_pages(spark.createDataFrame(pages, "page_id int, url string, html string"), scratch).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        last = max(p for p, _, h in pages if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id] == (len(payload), digest, *(("response", None) if last == page_id else ("revisit", last)))


def test_main_text_leaves_out_the_surroundings(spark):
    body = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy <div>now</div></div>"
            "<article><h1>Head &amp; line</h1><p>First\n <b>bold</b>ly said words of the text.<br>More<aside>Aside</aside></p><p>Last part.</p></article>"
            "<div id=comments>I like it</div><footer>&copy; F</footer></body></html>")
    text = "Head & line\nFirst boldly said words of the text. More\nLast part."
    pages = spark.createDataFrame([(1, "u", body), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "plain words")], "page_id int, url string, html string")
    labelled = spark.createDataFrame([(body, text)] * 5, "html string, text string")
    for known in (labelled, labelled.limit(0)):
        got = {r.page_id: r.text for r in extract_texts(pages, known).collect()}
        assert got == {1: text, 2: "", 3: "", 4: "", 5: "plain words"}


@pytest.mark.parametrize("page", [
    "<p class=notice>Please note<p>{0}</p><p>{0}</p>", "<ul><li class=share>Send<li>{0}</ul><p>{0}</p>",
    "<table><tr><td class=menu>Home<td>{0}</table><p>{0}</p>", "<div class='content has-sidebar'><p>{0}</p><p>{0}</p></div>",
    "<div class=widget><p>{0}</p><p>{0}</p></div>"])
def test_marked_elements_do_not_swallow_the_article(page):
    text = "words of an article that is long enough to be found " * 3
    weights = {"": -0.2, MARKED: MARKED_WEIGHT}
    assert page_text(page.format(text), weights) == "\n".join([text.strip()] * 2)


@pytest.mark.parametrize("page, lines", [
    ("<body><nav>Home</nav><form action='/page.aspx'><input name=state><select><option>Pick</select><h1>Title</h1><p>{0}</p></form>",
     ["Title", "{0}"]),
    ("<h2 class=header>A heading</h2><p>{0}</p><h3 class='header'>Another one</h3><p>{0}</p>", ["A heading", "{0}", "Another one", "{0}"]),
    ("<h1>Three word title</h1><div class='article-header-image'><img src=a></div><p>{0}</p>", ["Three word title", "{0}"]),
    ("<p>{0}</p><div class='share-box'></div><p>The end.</p>", ["{0}", "The end."]),
    ("<p>{0}</p><form><p>Get our letter</p><input name=mail></form>", ["{0}"]),
    ("<p>{0}</p><div class='share-box'>Send to friends</div>", ["{0}"])])
def test_short_parts_of_an_article_stay(page, lines):
    text = "words of an article that is long enough to be found " * 3
    weights = {"": -0.2, MARKED: MARKED_WEIGHT}
    assert page_text(page.format(text), weights) == "\n".join(lines).format(text.strip())


def test_mix_keeps_repeated_ids_and_clashing_columns(spark):
    rows = [(k % 40 if k % 5 else None, f"text {k} " * 20, "web", k, k) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy int, shard int")
    taken = mix_summary(docs)
    mixed = mixed_documents(docs).collect()
    assert {r.text for r in mixed} == {r[1] for r in rows}  # one and a half times all words: every text at least once
    assert sum(len(words(r.text)) for r in mixed) == sum(r.taken for r in taken.collect())
    assert all(r.text == f"text {r.shard} " * 20 and r._copy == r.shard for r in mixed)


def test_addresses_follow_lists_and_mined_rules(spark):
    labelled = [(f"http://{'bad' if k % 2 else 'good'}.org/{'spam' if k % 2 else 'news'}/{k}", bool(k % 2)) for k in range(200)]
    pages = [(1, "https://WWW.Example.com/en/1"), (2, "http://a.example.com/en/"), (3, "http://x.net/es/?q#f"), (4, "http://bad.org/spam/7"),
             (5, "http://good.org/news/7"), (6, None), (7, "no address"), (8, "http://notexample.com/en/1")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_addresses(
        spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(labelled, "url string, unwanted boolean")).collect()}
    assert got == {1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/", "example.com/en/", "block"),
                   3: ("x.net", "/es/", "net/es/", "block"), 4: ("bad.org", "/spam/7", None, "block"), 5: ("good.org", "/news/7", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notexample.com", "/en/1", "com/", "allow")}


@pytest.mark.parametrize("run", [repeat_report, near_duplicates, mix_summary, mixed_documents, personal_data_report])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).collect() == []


def test_neighbours_in_a_crowd_are_those_that_agree():
    # made-up signatures: all share half of their values, and every fourth follows the one before it closely
    draw = np.random.default_rng(9)
    marks = np.where(np.arange(MARKS) < MARKS // 2, 7, draw.integers(0, 256, (600, MARKS))).astype(np.uint8)
    for row in range(3, 600, 4):
        marks[row] = np.where(draw.random(MARKS) < 0.1, marks[row], marks[row - 1])
    roots = np.arange(600)
    roots[3] = roots[2]
    found = neighbours(marks, roots, crowd=50)
    assert set(found) == {(row - 1, row) for row in range(7, 600, 4)}
    assert found == neighbours(marks, roots, crowd=1000)


def test_documents_that_share_a_passage_are_told_apart(spark, monkeypatch):
    # made-up texts: all share one long passage, pairs of them nearly everything; no region counts as small
    monkeypatch.setattr("basketcast.llm.near_duplicates.SMALL_REGION", 1)
    draw = random.Random(2)
    passage = " ".join(f"shared{k}" for k in range(120))
    texts = []
    for k in range(80):
        own = " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(60))
        texts += [f"{passage} {own}", f"{passage} {own} end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(160)}
