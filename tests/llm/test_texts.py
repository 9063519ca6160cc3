import os
import re
import zlib
from html import unescape

import numpy as np
import pytest

from strata.llm import toxicity
from strata.llm.page_text import extract_text, page_articles, parse
from strata.llm.secret_scan import find_secrets, looks_random, most_random_window, scan_documents, spans_text
from strata.llm.source_mixing import document_rates, fit_rates, mix_stage
from strata.llm.token_files import _Frequencies, decode_blocks, encode_blocks, read_files, write_files
from strata.llm.tokens import vocabulary_path
from tests.conftest import data_root
from tests.llm.samples import DOCS, documents, written

SMALL = os.path.join(data_root(), "sf0.01")
# Made-up credentials.
KEY = "AKIA" + "Q7ZT" * 4
HASH = "9f86d081884c7d659a2feaa0c55ad015"


def test_known_formats_and_random_strings():
    text = f"é API_KEY = 'abc123' {KEY} token:short {HASH} ſecret=abcdefgh password=abcdefg"
    found = find_secrets(text)
    pick = lambda kind: [text[start:end] for start, k, end in found if k == kind]
    assert pick(0) == ["API_KEY = 'abc123", "password=abcdefg"] and pick(1) == [KEY] and pick(2) == [HASH]
    assert spans_text(found).startswith("assign:2:19,access:21:41")
    assert looks_random("xK9fQ2mZ7vLp4RtW8sYb3N") and not looks_random("internationalisation-and-more") and not looks_random("12345678901234567890123")
    assert find_secrets(None) == find_secrets("") == []


def test_window_entropy_matches_counting():
    string = "aabbccddeeffgghhiijjkkabcdefghijklmnopqrstuvw"
    windows = [string[i : i + 20] for i in range(len(string) - 19)]
    expected = max(-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows)
    assert abs(most_random_window(string) - expected) < 1e-9


def test_scan_has_a_row_per_document(spark):
    assert scan_documents(documents(spark)).count() == 15 and scan_documents(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("n", [1, 2048, 2049, 9000])
def test_blocks_round_trip(n):
    draw = np.random.default_rng(n)
    for ids in (np.minimum(draw.geometric(0.01, n), 49407).astype("<u4"), np.zeros(n, "<u4"), draw.integers(0, 49408, n).astype("<u4")):
        common = _Frequencies.count(ids)
        assert (decode_blocks(encode_blocks(ids, common), n, common) == ids).all()


def test_predictions_are_learned_by_all_streams_of_a_block():
    """Coding steps are few and wide, and what one stream has seen shortens the others."""
    phrase = np.random.default_rng(1).integers(0, 40_000, 3000).astype("<u4")
    ids = np.tile(phrase, 50)
    common = _Frequencies.count(ids)
    coded = encode_blocks(ids, common)
    assert len(coded) == 1 and 8 * len(coded[0]) < 1.5 * len(ids)
    assert (decode_blocks(coded, len(ids), common) == ids).all()


def test_damaged_and_cut_blocks_decode_to_other_ids():
    ids = np.random.default_rng(2).integers(0, 900, 5000).astype("<u4")
    common = _Frequencies.count(ids)
    (coded,) = encode_blocks(ids, common)
    # Blocks damaged on purpose: bytes turned over, cut off and missing.
    for damaged in (coded[:900] + bytes(255 - b for b in coded[900:1000]) + coded[1000:], coded[:-400], b"", bytes(255 - b for b in coded)):
        found = decode_blocks([damaged], len(ids), common)
        assert len(found) == len(ids) and (found != ids).any()


def test_files_hold_documents_in_order_and_notice_damage(spark, scratch):
    write_files(documents(spark), f"{scratch}/t", vocabulary_path())
    rows = sorted(read_files(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert len(rows) == 15 and [r.doc_id for r in rows if r.doc_id] == sorted(r.doc_id for r in rows if r.doc_id)
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1].tolist()]
    table = spark.read.parquet(f"{scratch}/t").selectExpr("* except (checksums)", "transform(checksums, c -> c + 1) as checksums")
    table.write.parquet(f"{scratch}/damaged")
    with pytest.raises(Exception, match="damaged blocks"):
        read_files(spark, f"{scratch}/damaged").collect()


def test_articles_of_pages(spark):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{SMALL}/pages.parquet").collect()}
    for r in page_articles(spark, SMALL).collect():
        inside = re.split("</article>|<footer>", html[r.page_id].split("<article>", 1)[1])[0]
        assert r.text == " ".join(unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", inside))).split()) and r.n_chars == len(r.text)


def test_site_templates_of_unmarked_pages(spark):
    page = lambda n: f"<body><div>Our site <b>sells</b> things</div><div class='menu'>Home</div><div>Story {n}&amp;more<br>ends</div><p>Call us</p></body>"
    rows = [(n, "http://a.test/x", page(n)) for n in range(8)] + [(8, "http://b.test/", page(8)), (9, None, None), (10, None, "")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3&more ends" and found[8] == "Our site sells things Story 8&more ends Call us" and found[9] == found[10] == ""


@pytest.mark.parametrize(
    "around",
    ["<body class='single no-sidebar'>{}</body>", "<body><div class='comments-open'>{}</div></body>", "<form id=all>{}</form>", "<main class='no-sidebar'><form>{}</form></main>", "<html class='no social'>{}"],
)
@pytest.mark.parametrize("story", ["<article class='post share'><p>The whole story</p></article>", "<div><p>The whole story</p></div>"])
def test_wrappers_with_misleading_names_keep_the_article(around, story):
    aside = "<nav>Home</nav><div class='comments'><article>Nice</article></div>" if "article" in story else "<nav>Home</nav><div class='menu'><a>More</a></div>"
    pieces = parse(around.format(story + aside))[1]
    assert "".join(pieces).split() == ["The", "whole", "story"]


def _texts(spark, pages):
    """Texts by number of ``pages``, a list of (url, html)."""
    rows = [(n, *page) for n, page in enumerate(pages)]
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


@pytest.mark.parametrize(
    "piece",
    ["<a href='x ", "<a href='x' \"", "<a", "<a<b", "<! ", "<!-- ", "</p>", "<p></b>", "<main><p>x", "<p title=\"'>", "'<a \"<b ", "<aaaa' ", "<script>", "&am", "<div class=menu>x</div>"],
)
def test_malformed_pages_take_time_in_proportion(piece):
    """A page of two million characters that leaves tags, quotes or comments open."""
    for rest in ("", "<p>The end", "'>"):
        parse("<article><p>Story" + piece * (2_000_000 // len(piece)) + rest)


def test_open_quotes_and_tags_are_text():
    text = lambda html: " ".join("".join(parse(html)[1]).split())
    assert text("<p>1 < 2 <b class='x>y'>bold</b> <a href='open>link</a> end") == "1 < 2 bold <a href='open>link end"
    assert text("<p>a<!-- <p>b --> c<!x> d <!-- e") == "a c d" and text("a <b") == "a <b" and text('<img alt="a > b">x<br/>y') == "x y"


def test_repeated_words_stay_in_sentences(spark):
    word = lambda n: "<em>not</em>" if n % 5 == 0 else "<b>Note</b>"
    found = _texts(spark, [("http://a.test/x", f"<div>Story {n} does {word(n)} end</div>") for n in range(50)])
    assert all(found[n] == f"Story {n} does {'Note' if n % 5 else 'not'} end" for n in range(50))


@pytest.mark.parametrize("size", [10, 400])
def test_templates_do_not_depend_on_the_size_of_the_host(spark, size):
    notice = lambda n: "<div>Tickets are sold at the gate</div><p>Call us</p>" if n < 8 else ""
    page = lambda n: f"<div>Story {n} begins<p>Yes.</p></div>{notice(n)}" if n % 40 == 0 else f"<div>Story {n} begins</div>{notice(n)}"
    pages = [(f"http://a.test/{'sport' if n < 8 else 'news'}/{n}", page(n)) for n in range(size)]
    copies = [(f"http://a.test/news/copy?{n}", f"<div><div>A story that</div><div>has several</div><div>addresses</div></div><div>Ad {n}</div>") for n in range(9)]
    found = _texts(spark, pages + copies)
    assert all(found[n] == f"Story {n} begins" + " Yes." * (n % 40 == 0) for n in range(size))
    assert all(found[size + n] == f"A story that has several addresses Ad {n}" for n in range(9))


def test_templates_inside_marked_articles(spark):
    page = "<nav>Top</nav><main><ul><li>News<li>Shop</ul><div class=text><p>Story {}</p><p>Yes.</p></div><section><p>Prices include tax</p></section></main>"
    copy = "<main><div>A story that</div><div>has several</div><div>addresses</div><i>Visit {}</i></main>"
    found = _texts(spark, [("http://a.test/x", page.format(n)) for n in range(8)] + [("http://a.test/y", copy.format(n)) for n in range(8)])
    assert all(found[n] == f"Story {n} Yes." and found[8 + n] == f"A story that has several addresses Visit {n}" for n in range(8))


def test_held_out_toxicity(spark):
    folder = os.path.join(data_root(), "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert len(rows) == 10_000 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    right = sum(p and t for p, t in held)
    assert right >= 0.9 * sum(t for _, t in held) and right >= 0.9 * sum(p for p, _ in held)


def test_rates_meet_the_targets(spark):
    rows = [(100 + i % 7, [p, 1 - p]) for i in range(400) for p in [0.95 if i % 5 else 0.1]]
    judged = spark.createDataFrame(rows, "n_tokens long, posteriors array<double>")
    for least in (0.0, 1.0):
        total = judged.withColumn("rate", fit_rates(judged, [0.5, 0.5], least)).selectExpr("sum(n_tokens * rate * posteriors[0]) a", "sum(n_tokens * rate * posteriors[1]) b", "min(rate) low").first()
        assert total.low >= least and abs(total.a / (total.a + total.b) - 0.5) < 0.05


@pytest.mark.parametrize("targets", [[0.5, 0.5], [0.9, 0.1], [0.3, 0.3, 0.4]])
def test_repeats_meet_the_targets_exactly(spark, caplog, targets):
    draw = np.random.default_rng(1)
    rows = [(int(n), p.tolist()) for n, p in zip(draw.integers(1, 900, 500), draw.dirichlet([0.5, 0.1, 0.2][: len(targets)], 500), strict=True)]
    judged = spark.createDataFrame(rows, "n_tokens long, posteriors array<double>")
    rates = np.array([r.rate for r in judged.select(fit_rates(judged, targets, 1.0).alias("rate")).collect()])
    totals = (rates * [n for n, _ in rows]) @ np.array([p for _, p in rows])
    assert rates.min() >= 1 and np.abs(totals / totals.sum() - targets).max() < 1e-5 and not caplog.records


def test_missed_targets_are_logged(spark, caplog):
    judged = spark.createDataFrame([(10, [0.5, 0.5])] * 3, "n_tokens long, posteriors array<double>")
    assert judged.select(fit_rates(judged, [0.9, 0.1], 1.0).alias("rate")).first().rate == 1
    assert "[0.5, 0.5] of the tokens instead of [0.9, 0.1]" in caplog.text


def test_mixing_keeps_every_document_at_least_once(spark, scratch):
    docs = documents(spark).selectExpr("*", "1 as row", "2 as copies")
    mixed = mix_stage(spark, written(docs, f"{scratch}/d"), SMALL)
    assert mixed.columns == docs.columns and mixed.count() >= 15 and mixed.distinct().count() == docs.distinct().count()
    assert document_rates(spark, SMALL).count() == 1000
