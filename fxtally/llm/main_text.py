"""Extract the main text of web pages after removing what a site repeats.

Every element's subtree is hashed with all its tags and text.  Subtrees that
recur on a large share of a host's distinct pages are that site's template and
are deleted; menus, adverts, forms and the like are also told by their tags and
names.  Inside an article the share must be larger, so shared passages stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
#: What follows a tag's name. Only a value's quotes may hold a >.
_REST = re.compile(r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
_DROPPED = frozenset("head nav footer aside form button select dialog svg object menu audio video canvas".split())
_CLUTTER = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored widget""".split()
)
#: In names of several words: what a header belongs to, what holds clutter, and what only tells of its absence or presence.
_TOPS, _HEADS = frozenset("header footer".split()), frozenset("site page global main top bottom".split())
_HOLDERS = frozenset("area bar block box container content inner left list panel right section slot wrap wrapper".split())
_STATES = frozenset("no not has have with without hide show is".split())
_MAIN = frozenset(("article", "main"))
#: These hold a page's whole text and are never template themselves.
_WHOLE = _MAIN | {"html", "body"}
#: Why text is dropped. Reader comments stay dropped even where they are articles themselves.
_KEPT, _ASIDE, _COMMENT = 0, 1, 2


def _named_clutter(tag: str, attributes: str) -> int:
    """Whether an element's class, id or role says that it is clutter: _KEPT, _ASIDE or _COMMENT.

    `comment-list` and `left-sidebar` say so, `no-sidebar` and `comments-open`
    don't.  Names on a page's own frame tell about the page, and an article is
    only ever dropped as a comment.
    """
    if tag in ("html", "body", "main"):
        return _KEPT
    found = _KEPT
    for name in " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)).lower().split():
        words = re.findall(r"[a-z]+", name) or [""]
        first, last = words[0], words[-1]
        if first in _STATES or not (
            last in _CLUTTER and (last not in _TOPS or len(words) == 1 or first in _HEADS) or first in _CLUTTER and last in _HOLDERS
        ):
            continue
        comment = "comment" in words or "comments" in words
        if comment or tag != "article":
            found = max(found, _COMMENT if comment else _ASIDE)
    return found


def read_page(html: str, template: frozenset[int] = frozenset()) -> tuple[str, list[int]]:
    """The main text of a page and the hashes of its subtrees that may be template.

    Blocks follow page order, joined by line breaks.  A subtree whose hash is
    in `template` is deleted; hashes are odd inside an article or main element
    and even outside, and words marked up in an article's sentences have none.  An end tag without its start is passed over,
    and a new block ends an open paragraph.  If the page has an article or
    main element with text, only that is kept.  Time grows with the page's
    length, however broken its markup is.
    """
    blocks: list[tuple[bool, str]] = []
    # tag, dropped, in the article, first block, first of run, content, place of the innermost element that isn't inline
    open_: list[tuple[str, int, bool, int, int, list[str], int]] = []
    opened: Counter[str] = Counter()
    run: list[str] = []
    hashes: list[int] = []
    dropped, inside, article = _KEPT, False, False

    def flush() -> None:
        nonlocal article
        text = " ".join("".join(run).split())
        if text:
            blocks.append((inside, text))
            article = article or inside
        run.clear()

    def close() -> None:
        nonlocal dropped, inside
        tag, _, _, first, start, content, _ = open_.pop()
        opened[tag] -= 1
        if tag not in _INLINE:
            flush()
        mark = int.from_bytes(blake2b("\0".join((tag, *content)).encode(), digest_size=8).digest(), "little", signed=True) & ~1 | inside
        if open_:
            open_[-1][5].append(str(mark))
        if tag not in _WHOLE and not (inside and tag in _INLINE):
            hashes.append(mark)
            if mark in template:
                if tag in _INLINE:
                    del run[start if len(blocks) == first else 0 :]
                blocks[first:] = [b for b in blocks[first:] if b[0] and not inside]
        dropped, inside = (open_[-1][1], open_[-1][2]) if open_ else (_KEPT, False)

    def say(text: str) -> None:
        if text:
            text = unescape(text)
            if not dropped:
                run.append(text)
            if open_ and not text.isspace():
                open_[-1][5].append(" ".join(text.split()))

    at, last = 0, html.rfind(">")
    while found := _TAG.search(html, at):
        comment = found[0] == "<!--"
        if found.start() > last and not comment:
            break  # a tag that never ends is text
        say(html[at : found.start()])
        if not found[2]:
            end = html.find("-->" if comment else ">", found.end())
            at = len(html) if end < 0 else end + (3 if comment else 1)
            continue
        rest = _REST.match(html, found.end())
        at = rest.end() if rest else html.index(">", found.end()) + 1
        tag = found[2].lower()
        if found[1]:
            if opened[tag]:
                while open_[-1][0] != tag:
                    close()
                close()
        elif tag in _RAW:
            end_tag = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end_tag.end() if end_tag else len(html)
        elif tag in _EMPTY:
            if tag == "hr":
                flush()
            elif tag == "br":
                say(" ")
        else:
            if tag not in _INLINE:
                flush()
                block = open_[-1][6] if open_ else -1
                if block >= 0 and open_[block][0] in ({"li", "p"} if tag == "li" else {"p"}):
                    while len(open_) > block:
                        close()
            named = _named_clutter(tag, html[found.end() : at - 1])
            if tag in _MAIN and named == _KEPT:
                dropped, inside = dropped if inside or dropped == _COMMENT else _KEPT, True
            else:
                dropped = max(dropped, named, _ASIDE if tag in _DROPPED or tag == "header" and not inside else _KEPT)
            opened[tag] += 1
            block = len(open_) if tag not in _INLINE else open_[-1][6] if open_ else -1
            open_.append((tag, dropped, inside, len(blocks), len(run), [], block))
    say(html[at:])
    while open_:
        close()
    flush()
    return "\n".join(text for main, text in blocks if main or not article), hashes


def site_templates(pages: DataFrame, least_pages: int = 5, least_share: float = 0.3, article_share: float = 0.6) -> DataFrame:
    """Per host the subtrees found on many of its pages: host and template hashes.

    A subtree counts once a page, and equal pages count as one.  It belongs to
    the template from `least_pages` pages and `least_share` of the host's pages
    on, `article_share` inside an article, so a host's list is bounded by the
    elements of a page over that share.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({0, *read_page(h)[1]}) for h in batch["html"]]  # 0 counts the pages themselves
            yield pd.DataFrame({"host": batch["host"], "page": batch["page"], "marks": found})

    marks = pages.select("host", F.md5("html").alias("page"), "html").mapInPandas(hashed, "host string, page string, marks array<long>")
    marks = marks.dropDuplicates(["host", "page"])
    counts = marks.select("host", F.explode("marks").alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") >= least_pages)
    total = often.where("mark = 0").select("host", F.col("n").alias("pages"))
    share = F.when(F.col("mark").bitwiseAND(1) == 1, article_share).otherwise(least_share)
    return often.where("mark <> 0").join(total, "host").where(F.col("n") >= F.col("pages") * share).groupBy("host").agg(F.collect_list("mark").alias("template"))


@lru_cache(maxsize=64)
def _marks(template: bytes) -> frozenset[int]:
    return frozenset(np.frombuffer(template, dtype=np.int64).tolist())


def extract_main_text(pages: DataFrame, pages_per_part: int = 10_000, **limits) -> DataFrame:
    """The main text of every page: page_id, url, text and its n_chars.

    A null html counts as empty and gives an empty text; pages without a host
    share one template, and repeated rows each give theirs.  Pages meet their
    host's template in parts of about `pages_per_part`, so a host with many
    pages burdens no single task.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    # hosts that fill more than one part: fewer than there are parts in all
    large = F.broadcast(pages.groupBy(host.alias("host")).agg(F.ceil(F.count(F.lit(1)) / pages_per_part).cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    templates = site_templates(rows, **limits).join(large, "host", "left").select("host", "template", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    placed = rows.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), parts).cast("int"))
    held = placed.join(templates, ["host", "part"], "left")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [b"" if t is None else np.asarray(t, dtype=np.int64).tobytes() for t in batch["template"]]
            texts = [read_page(h, _marks(t))[0] for h, t in zip(batch["html"], known)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return held.select("page_id", "url", "html", "template").mapInPandas(read, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long")
    )
