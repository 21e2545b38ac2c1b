"""Main text of web pages, from their markup and from what a host's pages share.

Markup tells most of a page apart: an ``article`` holds the text, and menus,
footers or adverts are named as such. Where it doesn't tell, repetition does.
The words of a host's pages are put one after another and sorted by what
follows each of them; neighbours in that order that agree for long and come
from different pages are boilerplate, and what is left is the page's own text.
Hosts too large for one sort are sorted in parts, and what two parts share is
found by the hashes of runs of 16 words, so the result is that of a single sort.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize

RUN_WORDS = 16  # a power of two
ANCHOR_WORDS = 4
PAGES_PER_PART = 1000
BYTES_PER_PART = 64 << 20
PARTS_PER_BUCKET = 16  # so a bucket has a bounded size, whatever the host's

# What the markup says about a text. Names in classes are less sure than elements: an
# article inside something with such a name (SHADED) counts if the page has no other.
FURNITURE, UNMARKED, ARTICLE, SHADED, NAMED = range(5)
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is no markup.
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
_FURNITURE_ELEMENTS = frozenset("nav header footer aside form menu dialog select button head svg object".split())
# Elements that don't end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
# Words in a class, id or role that name something other than the article.
_FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs header footer masthead cookie cookies consent notice notices alert popup "
    "modal newsletter subscribe subscription signup login comment comments commentlist disqus share sharing social "
    "related recommended search widget form complementary contentinfo".split())
_ARTICLE_NAMES = frozenset(("main", "article"))
# What follows these in a name isn't what the element is: "has-sidebar", "no-ads".
_NOT_ITSELF = re.compile(r"\b(?:no|not|non|has|have|with|without|hide|is)[_-]+[^\s_-]+")
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


def _kind(name: str, attributes: str) -> int:
    """What an element's name and attributes say about its content."""
    if name in _FURNITURE_ELEMENTS:
        return FURNITURE
    own = ARTICLE if name in _ARTICLE_NAMES else UNMARKED
    if attributes and name not in ("html", "body"):
        if _HIDDEN.search(attributes):
            return FURNITURE
        names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attributes)).lower()
        words = set(re.split(r"[\s_-]+", _NOT_ITSELF.sub(" ", names)))
        if words & _FURNITURE_NAMES:
            return SHADED if own == ARTICLE else NAMED
        if words & _ARTICLE_NAMES:
            return ARTICLE
    return own


def _inner(outer: int, own: int) -> int:
    """What holds inside an element, from what holds around it and what it says itself."""
    if outer == UNMARKED or outer == FURNITURE:
        return own if outer == UNMARKED else FURNITURE
    if outer == NAMED:
        return SHADED if own in (ARTICLE, SHADED) else FURNITURE if own == FURNITURE else NAMED
    return outer if own in (UNMARKED, ARTICLE) else FURNITURE


def page_blocks(html: str) -> list[tuple[str, int]]:
    """The blocks of text of a page in order, each with what the markup says about it."""
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, int]] = []  # elements that are open, and what holds inside
    inside, at = UNMARKED, 0

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append((text, inside))
        parts.clear()

    while found := _TAG.search(html, at):
        parts.append(unescape(html[at : found.start()]))
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in _INLINE and name not in ("br", "img") and not found[3]:
            continue
        if name not in _INLINE:
            end_block()
        if found[1]:
            depth = next((i for i in reversed(range(len(opened))) if opened[i][0] == name), None)
            if depth is not None:
                end = [kind for _, kind in opened[:depth]]
                if (end[-1] if end else UNMARKED) != inside:
                    end_block()
                del opened[depth:]
                inside = end[-1] if end else UNMARKED
        elif name in _RAW:
            close = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif name not in _VOID and not found[3].endswith("/"):
            if name in _CLOSED_BY_NEXT and opened and opened[-1][0] == name:
                opened.pop()
                inside = opened[-1][1] if opened else UNMARKED
            now = _inner(inside, _kind(name, found[3]))
            if name in _HEADINGS and len(opened) > 1 and opened[-1][0] == "header" and opened[-2][1] in (ARTICLE, SHADED):
                now = opened[-2][1]  # the title in an article's own header
            if now != inside:
                end_block()
                inside = now
            opened.append((name, inside))
    parts.append(unescape(html[at:]))
    end_block()
    return blocks


def shared_words(pages: list[list[str]], run: int = RUN_WORDS) -> list[np.ndarray]:
    """Which words of each page lie in a run of ``run`` words that another page has too.

    The suffixes of all pages are sorted by their first ``run`` words: a rank by
    the first word becomes one by the first two, four and so on.
    """
    lengths = np.array([len(words) for words in pages])
    numbers: dict[str, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for page in pages for w in page), np.int64, lengths.sum())
    page = np.repeat(np.arange(len(pages)), lengths)
    ends = np.cumsum(lengths)
    left = ends[page] - np.arange(len(words))  # words from here to the end of the page
    rank, length = words, 1
    while length < run and len(words):
        later = np.full(len(words), -1, np.int64)
        later[:-length] = rank[length:] if length < len(words) else later[:-length]
        later[left <= length] = -1
        rank = np.unique(rank * (len(words) + len(numbers) + 2) + later + 1, return_inverse=True)[1]
        length *= 2
    shared = np.zeros(len(words) + 1, np.int64)
    if len(words):
        order = np.argsort(rank, kind="stable")
        starts = np.flatnonzero(np.diff(rank[order], prepend=-1))
        several = np.minimum.reduceat(page[order], starts) < np.maximum.reduceat(page[order], starts)
        first = np.flatnonzero(several[rank] & (left >= run))
        np.add.at(shared, first, 1)
        np.add.at(shared, first + run, -1)
    return np.split(np.cumsum(shared[:-1]) > 0, ends[:-1])


def run_hashes(words: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """One hash for each ``run`` words in a row, from a hash of each word."""
    found = np.zeros(max(len(words) - run + 1, 0), np.uint64)
    for i in range(run):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(found)]
        found ^= found >> np.uint64(29)
    return found


def anchors(words: np.ndarray) -> np.ndarray:
    """For each run the least hash of ``ANCHOR_WORDS`` words in it, from a hash of each word.

    Equal runs have equal anchors, and neighbouring runs mostly share theirs.
    """
    least = run_hashes(words, ANCHOR_WORDS)
    reach, width = 1, RUN_WORDS - ANCHOR_WORDS + 1
    while reach < width and len(least):
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least * np.uint64(0x9E3779B97F4A7C15)  # the least hashes are all small; this spreads them


def page_runs(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of 16 words starts, counted through all pages, its hash and its anchor. No run leaves its page."""
    lengths = np.array([len(words) for words in pages], np.int64)
    values = hash_array(np.array([word for words in pages for word in words], object), categorize=False)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(values))
    first = np.flatnonzero(left >= RUN_WORDS)
    if not len(first):
        return first, np.empty(0, np.uint64), np.empty(0, np.uint64)
    return first, run_hashes(values)[first], anchors(values)[first]


def pack_blocks(blocks: list[tuple[str, int]]) -> bytes:
    """A page's blocks in compressed form. No text has a line break, so each block is a line that starts with its kind."""
    return zlib.compress("\n".join(f"{kind}{text}" for text, kind in blocks).encode(), 1)


def unpack_blocks(packed: bytes) -> list[tuple[str, int]]:
    lines = zlib.decompress(packed).decode()
    return [(line[1:], int(line[0])) for line in lines.split("\n")] if lines else []


def _words_of(blocks: list[tuple[str, int]]) -> list[str]:
    return [word for text, _ in blocks for word in text.split(" ")]


def _packed_words(pages: pa.Table) -> list[list[str]]:
    return [_words_of(unpack_blocks(packed)) for packed in pages.column("blocks").to_pylist()]


def _article_kind(kinds: Iterable[int]) -> int | None:
    """The kind of a page's article blocks, or None if the markup names no article."""
    found = set(kinds)
    return next((kind for kind in (ARTICLE, SHADED) if kind in found), None)


def _main_text(blocks: list[tuple[str, int]], shared: np.ndarray) -> tuple[str, int]:
    """The text of a page and how many of its words other pages share."""
    article = _article_kind(kind for _, kind in blocks)
    texts, repeated, at = [], 0, 0
    for text, kind in blocks:
        words = text.split(" ")
        here = shared[at : at + len(words)]
        at += len(words)
        if article is not None and kind == article:
            texts.append(text)
            repeated += int(here.sum())
        elif kind == UNMARKED and article is None and not here.all():
            texts.append(" ".join(word for word, known in zip(words, here) if not known))
    return " ".join(texts), repeated


def _not_empty(packed: pa.Table) -> pa.Table:
    return packed.filter(pc.greater(pc.binary_length(packed.column("hashes")), 0))


def _to_buckets(group: pa.Table, hashes: np.ndarray, kept: type) -> pa.Table:
    """A part's different hashes, packed by bucket: equal hashes of a host's parts meet in one bucket.

    Only the upper bits that fit into ``kept`` are sent.
    """
    buckets = group.column("buckets")[0].as_py()
    hashes = np.unique(hashes)
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    upper = (hashes >> np.uint64(64 - 8 * np.dtype(kept).itemsize)).astype(kept)[np.argsort(bucket, kind="stable")]
    packed = [x.tobytes() for x in np.split(upper, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])]
    return _not_empty(pa.table({
        "host": group.column("host").take(pa.array(np.zeros(buckets, np.int64))),
        "part": group.column("part").take(pa.array(np.zeros(buckets, np.int64))),
        "bucket": pa.array(range(buckets), pa.int64()), "hashes": pa.array(packed, pa.binary())}))


def _in_several_parts(sent: DataFrame, kept: type) -> DataFrame:
    """What ``_to_buckets`` sent, without the hashes that only one part has."""
    def meet(bucket: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, kept) for x in bucket.column("hashes").to_pylist()]
        _, number, parts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        several = np.split(parts[number] > 1, np.cumsum([len(x) for x in hashes])[:-1])
        found = [x[met].tobytes() for x, met in zip(hashes, several)]
        return _not_empty(pa.table({
            "host": bucket.column("host"), "part": bucket.column("part"), "hashes": pa.array(found, pa.binary())}))

    return sent.groupBy("host", "bucket").applyInArrow(meet, "host string, part long, hashes binary")


def _among(hashes: np.ndarray, known: pa.Table) -> np.ndarray:
    """Which of the hashes are in the packed ones."""
    return np.isin(hashes, np.frombuffer(b"".join(known.column("hashes").to_pylist()), hashes.dtype))


def _runs_across_parts(parsed: DataFrame) -> DataFrame:
    """The runs of 16 words that stand in several parts of a host: ``host``, ``part`` and packed ``hashes``.

    Most runs stand on one page alone. Their anchors, a seventh as many, are compared
    first, and only runs whose anchor is in several parts are compared themselves.
    """
    sent = "host string, part long, bucket long, hashes binary"
    nothing = pa.table({"host": pa.array([], pa.string()), "part": pa.array([], pa.int64()),
                        "bucket": pa.array([], pa.int64()), "hashes": pa.array([], pa.binary())})

    def send_anchors(group: pa.Table) -> pa.Table:
        if not group.column("buckets")[0].as_py():
            return nothing
        return _to_buckets(group, page_runs(_packed_words(group))[2], np.uint32)

    def send_runs(group: pa.Table, met: pa.Table) -> pa.Table:
        if not len(met):
            return nothing
        _, runs, by = page_runs(_packed_words(group))
        return _to_buckets(group, runs[_among((by >> np.uint64(32)).astype(np.uint32), met)], np.uint64)

    parts = parsed.groupBy("host", "part")
    met = _in_several_parts(parts.applyInArrow(send_anchors, sent), np.uint32)
    return _in_several_parts(parts.cogroup(met.groupBy("host", "part")).applyInArrow(send_runs, sent), np.uint64)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Text that the markup names as
    something else is left out. If a page marks its article, that is the text,
    whole, also where other pages quote it. If it doesn't, the text is what no
    other page of the host has in a run of 16 words, however many pages it has.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (blocks joined by
    one space; white space inside a block is one space), ``n_chars`` and
    ``n_shared_words``, the words of a marked article that lie in a run of 16 words
    which any other page of the host has as well.
    A null or empty page has an empty text; a null url is a host of its own;
    repeated rows come back as often as they occur; other columns are ignored.
    """
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pack_blocks(page_blocks(html.as_py() or "")) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("page_id", "url", "host", "part", "buckets")), pa.array(found, pa.binary())],
                ["page_id", "url", "host", "part", "buckets", "blocks"])

    def choose(group: pa.Table, across: pa.Table) -> pa.Table:
        blocks = list(map(unpack_blocks, group.column("blocks").to_pylist()))
        words = list(map(_words_of, blocks))
        shared = shared_words(words)
        if len(across):
            first, runs, _ = page_runs(words)
            marks = np.zeros(sum(map(len, words)) + 1, np.int64)
            first = first[_among(runs, across)]
            marks[first] += 1
            marks[first + RUN_WORDS] -= 1
            known = np.split(np.cumsum(marks[:-1]) > 0, np.cumsum([len(x) for x in words])[:-1])
            shared = [here | there for here, there in zip(shared, known)]
        texts, repeated = zip(*map(_main_text, blocks, shared)) if blocks else ((), ())
        return pa.table({
            "page_id": group.column("page_id"), "url": group.column("url"), "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()), "n_shared_words": pa.array(repeated, pa.int64())})

    id_type = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    size = F.greatest(F.count("*") / PAGES_PER_PART, F.sum(F.octet_length("html")) / BYTES_PER_PART)
    large = materialize(hosted.groupBy("host").agg(F.ceil(size).alias("parts")).filter("parts > 1"))
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))).alias("part")
    buckets = F.coalesce(F.ceil(F.col("parts") / PARTS_PER_BUCKET), F.lit(0)).alias("buckets")  # none if there is one part
    dealt = hosted.join(large, "host", "left").select("page_id", "url", "html", "host", part, buckets)
    # All steps below read the same shuffled texts, so pages are parsed and moved once.
    parsed = dealt.mapInArrow(
        parse, f"page_id {id_type}, url string, host string, part long, buckets long, blocks binary")
    across = _runs_across_parts(parsed)
    return parsed.groupBy("host", "part").cogroup(across.groupBy("host", "part")).applyInArrow(
        choose, f"page_id {id_type}, url string, text string, n_chars long, n_shared_words long")
