"""Main text of web pages, without what a site repeats around its articles.

Every block is hashed with all it holds, in marked articles all but paragraphs and the like.  Hashes
that recur on several pages of a host belong to the site's template, and their blocks are deleted.  So
are elements whose name, class or id says that they are menus, notices, forms and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path
from strata.sources.tables import load

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>"']*)""")
TAG_SIGNS = re.compile(r"""[>"']""")
# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
# Elements that are never part of the main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Blocks that are parts of running text, lists and tables; short ones recur by chance.
LINES = {"blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "td", "th", "tr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}
WHOLE = MAIN | {"html", "body"}


def markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Comments, declarations and tags as (start, end, "/" of closing tags, name, attributes).

    A tag ends at the first ``>`` outside quotes; without one its ``<`` is text, and an open comment takes
    the rest of the page.  What was found on the way to no end is remembered, so that the time stays in
    proportion to the page, however many tags and quotes are left open.
    """
    last, sign, endless = html.rfind(">"), None, set()

    def end_of_tag(at: int) -> int:
        nonlocal sign
        passed = []
        while at <= last:
            if sign is None or not sign[0] <= at <= sign[1]:
                found = TAG_SIGNS.search(html, at)
                sign = (at, found.start())
            at = sign[1]
            if html[at] == ">":
                return at + 1
            if at in endless:
                break
            passed.append(at)
            at = html.find(html[at], at + 1) + 1
            if not at:
                break
        endless.update(passed)
        return 0

    at = html.find("<")
    while at >= 0:
        end = 0
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4) + 3
            yield at, end if end > 2 else len(html), "", "", ""
            end = end if end > 2 else len(html)
        elif at < last and html[at + 1] in "!?":
            end = html.find(">", at) + 1
            yield at, end, "", "", ""
        elif at < last and (tag := TAG.match(html, at)) and (end := end_of_tag(tag.end())):
            yield at, end, tag[1], tag[2], html[tag.end() : end - 1]
        at = html.find("<", end or at + 1)


class _Element:
    __slots__ = ("name", "said", "up", "named", "aside", "main", "link", "digest", "first", "end", "own")

    def __init__(self, name: str, said: str, up: _Element | None, first: int):
        self.name, self.said, self.up, self.first, self.end, self.own = name, said, up, first, first, 0
        self.main = name in MAIN or up is not None and up.main
        self.link = name == "a" or up is not None and up.link
        # Pages and articles are no asides, whatever class they have.
        self.named = name not in WHOLE and (name in ASIDE and not (self.main and name == "header") or bool(said and ASIDE_WORDS.search(said)))
        self.digest = xxhash.xxh3_64(name.encode())


def _unwrap(elements: list[_Element], *inside: _Element) -> None:
    """Take ``inside`` and all around them, and elements of the same name and class, for wrappers instead of asides."""
    kinds, seen = set(), set()
    for inner in inside:
        while inner and inner not in seen:
            seen.add(inner)
            if inner.named and inner.said:
                kinds.add((inner.name, inner.said))
            inner.named, inner = False, inner.up
    if kinds:
        for e in elements:
            e.named = e.named and (e.name, e.said) not in kinds


def _spread(elements: list[_Element]) -> bool:
    """Let elements inherit from those around them; whether the page marks its article."""
    for e in elements[1:]:
        e.aside = e.named or e.up.aside
        e.main = not e.aside and (e.up.main or e.name in MAIN)
    return any(e.main for e in elements)


def _find_main(elements: list[_Element]) -> bool:
    """Settle which elements are asides and which are in the article; whether the page marks its article.

    Names mislead: a page with ``no-sidebar`` or a form around everything is no aside.  What holds the
    main element or the longest article is a wrapper, while shorter articles in asides are comments and
    teasers.  So is the largest form or element with such a class when nothing but links is left otherwise.
    """
    if not any(e.named for e in elements):
        return _spread(elements)
    homes, sizes = {}, {}
    for e in elements:
        home = homes[e] = e if e.name in MAIN else None if e.named or not e.up else homes[e.up]
        if home:
            sizes[home] = sizes.get(home, 0) + e.own
    _spread(elements)
    _unwrap(elements, *(e for e in sizes if e.name == "main"), *([max(sizes, key=lambda e: (sizes[e], not e.aside))] if sizes else []))
    while True:
        marked = _spread(elements)
        if any(e.own for e in elements if not e.aside and (e.main or not marked)):
            return marked
        held = {e: e.own for e in elements}
        for e in reversed(elements[1:]):
            held[e.up] += held[e]
        wrappers = [e for e in elements if e.named and held[e] and not e.up.aside and (e.up.main or not marked) and e.name not in ASIDE - {"form"}]
        if not wrappers:
            return marked
        _unwrap(elements, max(wrappers, key=held.get))


def _merge(pieces: list[str], elements: list[tuple[int, int, int]]) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The elements that hold text, and the pieces joined where none of them begins or ends."""
    filled = [0, *accumulate(bool(t.strip()) for t in pieces)]
    elements = [e for e in elements if filled[e[1]] < filled[e[2]]]
    cuts = sorted({0, len(pieces), *(at for e in elements for at in e[1:])})
    places = {at: n for n, at in enumerate(cuts)}
    return ["".join(pieces[a:b]) for a, b in pairwise(cuts)], [(h, places[first], places[end]) for h, first, end in elements]


def _hash(element: _Element) -> int:
    """Hash of an element with all it holds; odd for LINES."""
    return (element.digest.intdigest() - 2**63) & ~1 | (element.name in LINES)


def _story(elements: list[_Element], texts: list[str]) -> int:
    """A hash that copies of an article share, whatever else their pages hold: of the main headings and the three longest texts."""
    found = xxhash.xxh3_64()
    for e in elements:
        if e.name == "h1":
            found.update(e.digest.digest())
    for text in sorted(set(texts), key=lambda t: (-len(t), t))[:3]:
        found.update(text.encode("utf-8", "surrogatepass") + b"\n")
    return found.intdigest() - 2**63


def parse(html: str | None) -> tuple[bool, list[str], list[tuple[int, int, int]], int]:
    """Whether the page marks its article, the pieces of text kept so far (blocks are set apart by
    pieces of one space), for each block that may be template (hash, first piece, end), and a hash of the story."""
    html = html or ""
    page = _Element("", "", None, 0)
    page.aside = False
    stack, pieces, elements = [page], [], [page]

    def add(text: str) -> None:
        top = stack[-1]
        top.digest.update(text.encode("utf-8", "surrogatepass"))
        text = unescape(text)
        if not top.link:
            top.own += len(text.strip())
        pieces.append((top, text))

    def close() -> None:
        done = stack.pop()
        still_open[done.name] -= 1
        stack[-1].digest.update(done.digest.digest())
        done.end = len(pieces)

    at, still_open = 0, Counter()
    for start, end, closing, name, attributes in markup(html):
        if start < at:
            continue
        if start > at:
            add(html[at:start])
        at = end
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            pieces.append((stack[-1], " "))
        if closing:
            if still_open[name]:
                while stack[-1].name != name:
                    close()
                close()
        elif name in RAW:
            shut = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = shut.end() if shut else len(html)
        elif name not in VOID and not attributes.endswith("/"):
            if name == "p" and stack[-1].name == "p":
                close()
            said = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
            stack.append(_Element(name, said, stack[-1], len(pieces)))
            elements.append(stack[-1])
            still_open[name] += 1
    if at < len(html):
        add(html[at:])
    while len(stack) > 1:
        close()
    marked = _find_main(elements)
    texts = [text if text == " " or not e.aside and (e.main or not marked) else "" for e, text in pieces]
    # What stands around a marked article is never deleted with it.
    return marked, texts, [(_hash(e), e.first, e.end if e.main == marked else e.first) for e in elements[1:] if e.name not in (INLINE | LINES | MAIN if e.main else INLINE)], _story(elements, texts)


def _join(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def _site(url: str | None) -> tuple[str, str]:
    """The host of ``url``, and its section: the host with the first folder of the path."""
    found = re.match(r"[a-z][a-z0-9+.-]*://([^/?#]*)(/[^/?#]+(?=/[^/?#]))?", url or "", re.IGNORECASE)
    return (found[1].lower(), found[1].lower() + (found[2] or "")) if found else ("", "")


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sites, stories, hashes, firsts, ends = [], [], [], [], [], []
        for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True):
            _, pieces, elements, story = parse(html)
            pieces, held = _merge(pieces, elements)
            sites.append([xxhash.xxh3_64_intdigest(s.encode("utf-8", "surrogatepass")) - 2**63 for s in dict.fromkeys(_site(url))])
            stories.append(story)
            # Without blocks in it a text is finished; of others the pieces are kept until templates are known.
            texts.append(pieces if held else [_join(pieces)])
            # Blocks that hold none of the text only count for other pages; they come last.
            inside = {e[0] for e in held}
            hashes.append([e[0] for e in held] + [e[0] for e in elements if e[0] not in inside])
            firsts.append([e[1] for e in held] or None)
            ends.append([e[2] for e in held] or None)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(sites, longs), pa.array(stories, pa.int64()), pa.array(texts, pa.list_(pa.string())), *[pa.array(a, longs) for a in (hashes, firsts, ends)]],
            ["page_id", "url", "sites", "story", "pieces", "hashes", "firsts", "ends"],
        )


def _without_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for row in batch.to_pylist():
            pieces, repeated = row["pieces"], set(row["repeated"] or ())
            for h, first, end in zip(row["hashes"], row["firsts"], row["ends"], strict=False):
                if h in repeated:
                    pieces[first:end] = [" "] * (end - first)
            texts.append(_join(pieces))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.1) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html): page_id, url and text.

    Blocks are template when ``least_pages`` pages of the host hold them, however large the host is;
    copies of one article count as one page.  Paragraphs, list items and the like must also be on the
    share ``least_share`` of the pages of the host or of one of its sections, as "Yes." may be in many
    stories; in marked articles they always stay.  Pages without a host in their url form one host.
    Null html gives an empty text.
    """
    spark, path = pages.sparkSession, scratch_path(pages.sparkSession, "parsed-pages")
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    source.mapInArrow(_parse_pages, "page_id long, url string, sites array<long>, story long, pieces array<string>, hashes array<long>, firsts array<long>, ends array<long>").write.parquet(path)
    parsed = spark.read.parquet(path)
    done = parsed.where("firsts IS NULL").select("page_id", "url", F.col("pieces")[0].alias("text"))

    unfinished = parsed.where("firsts IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
    line = F.col("hash") % 2 != 0
    blocks = parsed.select("sites", "story", F.explode(F.array_distinct("hashes")).alias("hash"))
    # Sections matter only to the share that lines need.
    blocks = blocks.select(F.explode(F.when(line, F.col("sites")).otherwise(F.slice("sites", 1, 1))).alias("site"), "story", "hash")
    counts = blocks.distinct().groupBy("site", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages)
    sizes = parsed.select(F.explode("sites").alias("site"), "story").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    lines = counts.where(line).join(sizes, "site").where(F.col("n") >= least_share * F.col("pages")).select("site", "hash")
    template = counts.where(~line).select("site", "hash").unionByName(lines)
    held = unfinished.select("row", F.explode("sites").alias("site"), F.array_distinct(F.slice("hashes", F.lit(1), F.size("firsts"))).alias("hashes")).select("row", "site", F.explode("hashes").alias("hash"))
    repeated = held.join(template, ["site", "hash"]).groupBy("row").agg(F.collect_set("hash").alias("repeated"))
    rest = unfinished.join(repeated, "row", "left").select("page_id", "url", "pieces", "hashes", "firsts", "ends", "repeated")
    return done.unionByName(rest.mapInArrow(_without_templates, "page_id long, url string, text string"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    found = extract_text(load(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
