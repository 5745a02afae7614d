"""Main text of web pages, by wrappers inferred for each template of a host.

Pages of one host with the same outline of outer containers come from one
template. A wrapper describes it as a regular expression without alternatives:
tags, text slots, optional parts and repeated groups. It starts as one page's
stream of tags and texts and is aligned with all other pages of the template:
tasks align the pages that they read, and the wrappers of the tasks are joined.
Where two texts differ there is a slot; tags that only one page has are
optional; parts that follow themselves are repeated.

The text of all pages of the template is summed for each container, and the
region that holds all of the text in slots is the article. All text inside this
region counts, whether other pages repeat it or not, except what stands in
menus, notices, comments and the like.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from itertools import takewhile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus, settled, sorted_groups

#: Templates whose wrappers a task holds before it hands them on.
HELD_TEMPLATES = 500
#: Containers inside each other that an outline tells apart.
OUTLINE_DEPTH = 5
LONGEST_GROUP = 8
_MARKED = re.compile(r"(?:article|main)\b")
_NUMBER = re.compile(r"[0-9]+")

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|template|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|</?[a-z][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                    re.IGNORECASE)
#: Elements that hold others and have to be closed.
CONTAINERS = frozenset(
    "html head body title main article section div nav header footer aside form ul ol dl table "
    "figure blockquote details dialog fieldset button label".split())
#: Containers that lay out a page.
OUTER = frozenset("html body main article section div nav header footer aside form".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
HIDDEN_TAGS = frozenset("head title nav footer aside button label dialog".split())
#: Words in class, id or role that mark readers' comments.
COMMENT_NAMES = frozenset("comment comments disqus reply replies".split())
#: Further words that mark what is not article text.
HIDDEN_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navigation "
    "breadcrumb breadcrumbs sidebar cookie cookies consent notice notices popup modal newsletter "
    "subscribe share sharing social related footer masthead widget pagination search "
    "login".split())


@dataclass(frozen=True)
class Piece:
    """One part of a page or wrapper. ``text`` is None where texts differ;
    ``starts`` counts the pages whose text after the title begins here."""

    key: str
    path: str
    text: str | None = ""
    chars: int = 0
    optional: bool = False
    starts: int = 0


class Region(NamedTuple):
    """The container of the article, and the containers that hold article text
    although their names or elements suggest otherwise."""

    path: str
    opened: frozenset[str] = frozenset()


def _label(tag: str, more: str) -> str:
    """The tag with the words of its class, id and role."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(more)).lower()
    return ".".join([tag, *sorted(_NUMBER.sub("0", names.replace("/", "_")).split())])


def read_page(source: str) -> Iterator[tuple[str, str, bool, str]]:
    """``(key, path, hidden, text)`` of every tag and text of a page.

    ``path`` names the containers around it, with numbers levelled, since many
    pages bear their own number in a class or id; ``hidden`` tells whether one of
    them never holds article text. Tags that nobody closed end with the
    container around them.
    """
    stack: list[tuple[str, str, bool]] = []
    at = 0
    for part in [*_PART.finditer(source), None]:
        stop = part.start() if part else len(source)
        if stop > at:
            path, hidden = (stack[-1][1], stack[-1][2]) if stack else ("", False)
            yield "#", path, hidden, source[at:stop]
        if part is None:
            break
        at = part.end()
        if not part["tag"]:
            continue
        tag = part["tag"].lower()
        closed_hidden = False
        if tag in CONTAINERS and part["end"]:
            opened = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
            if opened is not None:
                closed_hidden = stack[opened][2]
                del stack[opened:]
        elif tag in CONTAINERS:
            path, hidden = (stack[-1][1], stack[-1][2]) if stack else ("", False)
            hidden |= tag in HIDDEN_TAGS
            stack.append((tag, f"{path}/{_label(tag, part['more'])}", hidden))
        path, hidden = (stack[-1][1], stack[-1][2]) if stack else ("", False)
        yield f"<{part['end']}{tag}>", path, hidden or closed_hidden, ""


@lru_cache(maxsize=20_000)
def _doubtful(path: str) -> tuple[tuple[str, str], ...]:
    """Containers on the path that may not hold article text, and why:
    ``comments``, ``name`` (or a form) or ``header``."""
    found = []
    steps = path.split("/")
    for i, step in enumerate(steps):
        tag, _, names = step.partition(".")
        words = set(re.split(r"[^a-z]+", names))
        if tag in ("html", "body"):
            continue
        if words & COMMENT_NAMES:
            found.append(("/".join(steps[:i + 1]), "comments"))
        elif tag == "form" or words & HIDDEN_NAMES:
            found.append(("/".join(steps[:i + 1]), "name"))
        elif tag == "header" and not any(_MARKED.match(s) for s in steps[:i]):
            found.append(("/".join(steps[:i + 1]), "header"))
    return tuple(found)


def _opened(texts: list[Piece]) -> frozenset[str]:
    """Doubtful containers that hold article text all the same.

    Comments can be longer than the article, so a container named after them
    has to hold the text that follows the title. Others have to hold most of
    the text outside comments. A header counts inside another container than
    the page's body.
    """
    starts: Counter[str] = Counter()
    for piece in texts:
        starts.update({c: piece.starts for c, why in _doubtful(piece.path) if why == "comments"})
    pages = sum(p.starts for p in texts)
    opened = {c for c, n in starts.items() if 2 * n > pages}
    weight: Counter[str] = Counter()
    whole = 0
    for piece in texts:
        doubts = _doubtful(piece.path)
        if all(c in opened for c, why in doubts if why == "comments"):
            whole += piece.chars
            weight.update({c: piece.chars for c, why in doubts if why == "name"})
            opened.update(c for c, why in doubts if why == "header"
                          and re.split(r"[/.]", c.rpartition("/")[0].rpartition("/")[2])[0]
                          not in ("", "html", "body"))
    return frozenset(opened | {c for c, n in weight.items() if 2 * n > whole})


def _left_out(path: str, opened: frozenset[str]) -> bool:
    return any(c not in opened for c, _ in _doubtful(path))


def _visible(source: str) -> list[Piece]:
    pieces = [Piece(key, path, " ".join(text.split()), len(text.strip()))
              for key, path, hidden, text in read_page(source)
              if not hidden and (key != "#" or text.strip())]
    # The title is the last heading of the first rank, else the first heading.
    title = max((i for i, p in enumerate(pieces) if p.key == "</h1>"), default=None)
    if title is None:
        title = next((i for i, p in enumerate(pieces) if re.match("</h[2-6]>", p.key)), 0)
    start = next((i for i in range(title, len(pieces)) if pieces[i].key == "#"), None)
    if start is not None:
        pieces[start] = replace(pieces[start], starts=1)
    return pieces


def _repeats(pieces: list[Piece]) -> set[tuple[str, ...]]:
    """Groups of tags and texts that follow themselves."""
    keys = [p.key for p in pieces]
    return {tuple(keys[i:i + n]) for n in range(2, LONGEST_GROUP + 1)
            for i in range(len(keys) - 2 * n + 1) if keys[i:i + n] == keys[i + n:i + 2 * n]}


class Wrapper(NamedTuple):
    """What the aligned pages have in common, and the groups that any of them repeats."""

    groups: frozenset[tuple[str, ...]]
    pieces: list[Piece]


def _fold(pieces: list[Piece], groups: dict[str, list[tuple[str, ...]]]) -> list[Piece]:
    """Put one piece in place of each run of a repeated group.

    ``groups`` holds them by the keys that a run can begin with: their first, and
    that of a run which is folded already.
    """
    keys = [p.key for p in pieces]
    out, at = [], 0
    while at < len(pieces):
        for group in groups.get(keys[at], ()):
            end, folded = at, f"({''.join(group)})+"
            while end < len(keys):
                if keys[end] == folded:
                    end += 1
                elif tuple(keys[end:end + len(group)]) == group:
                    end += len(group)
                else:
                    break
            if end > at:
                run = pieces[at:end]
                out.append(Piece(folded, run[0].path, None, sum(p.chars for p in run),
                                 all(p.optional for p in run), sum(p.starts for p in run)))
                at = end
                break
        else:
            out.append(pieces[at])
            at += 1
    return out


def _pair(wrapper: list[Piece], page: list[Piece]) -> list[Piece]:
    """Both sides of equal tags and texts in one."""
    return [Piece(x.key, x.path, x.text if x.text == y.text else None, x.chars + y.chars,
                  x.optional or y.optional, x.starts + y.starts)
            for x, y in zip(wrapper, page)]


def _align(wrapper: list[Piece], page: list[Piece]) -> list[Piece]:
    out: list[Piece] = []
    same = SequenceMatcher(None, [(p.key, p.path) for p in wrapper],
                           [(p.key, p.path) for p in page], autojunk=False)
    for kind, a, b, c, d in same.get_opcodes():
        if kind == "equal":
            out += _pair(wrapper[a:b], page[c:d])
        else:
            out += [replace(p, optional=True) for p in wrapper[a:b] + page[c:d]]
    return out


def join_wrappers(parts: Iterable[Wrapper]) -> Wrapper:
    """One wrapper for all pages of ``parts``. Those built alike are joined piece by
    piece, so only different builds have to be aligned."""
    parts = list(parts)
    every = frozenset().union(*(p.groups for p in parts))
    groups: dict[str, list[tuple[str, ...]]] = {}
    # Short groups first, so that a run of paragraphs is not read as pairs.
    for group in sorted(every, key=lambda g: (len(g), g)):
        for key in (group[0], f"({''.join(group)})+"):
            groups.setdefault(key, []).append(group)
    builds: dict[tuple[tuple[str, str], ...], list[Piece]] = {}
    for part in parts:
        pieces = _fold(part.pieces, groups)
        build = tuple((p.key, p.path) for p in pieces)
        builds[build] = _pair(builds[build], pieces) if build in builds else pieces
    return Wrapper(every, reduce(_align, builds.values()))


def _page_wrapper(pieces: list[Piece]) -> Wrapper:
    return Wrapper(frozenset(_repeats(pieces)), pieces)


def infer_wrapper(sources: list[str]) -> list[Piece]:
    """The wrapper of some pages of one template."""
    return join_wrappers(_page_wrapper(_visible(s)) for s in sources).pieces


def _packed(wrapper: Wrapper) -> str:
    return json.dumps([sorted(wrapper.groups), [astuple(p) for p in wrapper.pieces]])


def _unpacked(text: str) -> Wrapper:
    groups, pieces = json.loads(text)
    return Wrapper(frozenset(map(tuple, groups)), [Piece(*p) for p in pieces])


def expression(wrapper: list[Piece]) -> str:
    """The wrapper as a regular expression; ``#`` is a text slot."""
    parts = [p.key if p.key != "#" or p.text is None else p.text for p in wrapper]
    return "".join(f"({x})?" if p.optional else x for x, p in zip(parts, wrapper))


def article_region(wrapper: list[Piece]) -> Region:
    """The container that holds the article.

    It is the innermost container around all text in slots, or around all text
    where slots hold less than half of it, as on copies of one page. Where
    ``article`` or ``main`` elements have such text, only theirs counts.
    """
    texts = [p for p in wrapper if p.chars]
    slots = [p for p in texts if p.text is None]
    if (not any(p.key == "#" for p in slots)
            or 2 * sum(p.chars for p in slots) < sum(p.chars for p in texts)):
        slots = texts
    opened = _opened(slots)
    paths = [p.path.split("/") for p in slots if not _left_out(p.path, opened)]
    marked = [s[:i + 1] for s in paths for i, step in enumerate(s) if _MARKED.match(step)]
    return Region("/".join(_shared_start(marked or paths)), opened)


def _shared_start(paths: list[list[str]]) -> list[str]:
    """The steps that all paths begin with."""
    return [steps[0] for steps in takewhile(lambda x: len(set(x)) == 1, zip(*paths))]


def region_text(source: str, region: Region) -> str:
    """Text blocks inside the region, joined by empty lines."""
    blocks: list[list[str]] = [[]]
    for key, path, hidden, text in read_page(source):
        if key != "#":
            name = key.strip("</>")
            if name == "br":
                blocks[-1].append(" ")
            elif name not in INLINE:
                blocks.append([])
        elif (not hidden and (path == region.path or path.startswith(f"{region.path}/"))
              and not _left_out(path, region.opened)):
            blocks[-1].append(text)
    joined = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(b for b in joined if b)


def outline(source: str) -> str:
    """Digest of a page's outer containers, whatever their order and number.

    Containers that text is set in, such as lists and tables, do not count.
    """
    found = set()
    stack: list[str] = []
    for part in _PART.finditer(source):
        tag = (part["tag"] or "").lower()
        if tag not in OUTER:
            continue
        if part["end"]:
            if tag in (tags := [s.partition(".")[0] for s in stack]):
                del stack[len(tags) - 1 - tags[::-1].index(tag):]
            continue
        stack.append(_label(tag, part["more"]))
        if len(stack) <= OUTLINE_DEPTH:
            found.add("/".join(stack))
    return hashlib.blake2b("\n".join(sorted(found)).encode("utf-8", "replace"),
                           digest_size=8).hexdigest()


_PARTS = {"host": "string", "outline": "string", "part": "string", "chars": "long",
          "starts": "long", "low": "long", "high": "long", "wrapper": "string"}


def _text_sums(frame: pd.DataFrame, wrappers: dict[tuple[str, str], Wrapper]) -> pd.DataFrame:
    """Text sums of some pages by container, whose path is ``part``. The pages are
    also aligned with the ``wrappers`` of their templates."""
    sums: dict[tuple[str, str, str], list[int]] = {}
    pages: dict[tuple[str, str], list[Wrapper]] = {}
    for host, source in zip(frame.host, frame.html):
        kind = outline(source)
        pieces = _visible(source)
        pages.setdefault((host, kind), []).append(_page_wrapper(pieces))
        own: dict[str, list] = {}
        for piece in pieces:
            if piece.chars:
                held = own.setdefault(piece.path, [0, 0, 0])
                held[0] += piece.chars
                held[1] += piece.starts
                held[2] = zlib.crc32(piece.text.encode("utf-8", "replace"), held[2])
        for path, (chars, starts, check) in own.items():
            held = sums.setdefault((host, kind, path), [0, 0, check, check])
            held[:] = (held[0] + chars, held[1] + starts, min(held[2], check),
                       max(held[3], check))
    for template, found in pages.items():
        known = [wrappers[template]] if template in wrappers else []
        wrappers[template] = join_wrappers(known + found)
    return pd.DataFrame([(*key, *held, None) for key, held in sums.items()], columns=[*_PARTS])


def _wrapper_rows(wrappers: dict[tuple[str, str], Wrapper]) -> pd.DataFrame:
    return pd.DataFrame([(*template, None, 0, 0, 0, 0, _packed(wrapper))
                         for template, wrapper in wrappers.items()], columns=[*_PARTS])


def template_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``outline``, ``region``, ``opened`` and ``wrapper`` for each
    template of each host of ``url``.

    Each task first sums the text of its pages by container and aligns them to one
    wrapper for each template, so a host with a third of all pages moves no more
    than others.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[tuple[str, str], Wrapper] = {}
        for frame in frames:
            yield _text_sums(frame, wrappers)
            if len(wrappers) > HELD_TEMPLATES:
                yield _wrapper_rows(wrappers)
                wrappers.clear()
        yield _wrapper_rows(wrappers)

    def infer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, "template"):
            whole = group.part.isna()
            wrapper = join_wrappers(map(_unpacked, group.wrappers[whole].iloc[0])).pieces
            slots = {p.path for p in wrapper if p.key == "#" and p.text is None}
            sums = group[~whole]
            region = article_region([
                Piece("#", path, None if low != high or path in slots else "", chars,
                      starts=starts)
                for path, chars, starts, low, high in zip(sums.part, sums.chars, sums.starts,
                                                          sums.low, sums.high)])
            yield pd.DataFrame({"host": [group.host.iloc[0]], "outline": [group.outline.iloc[0]],
                                "region": [region.path], "opened": [sorted(region.opened)],
                                "wrapper": [expression(wrapper)]})

    parts = (pages.where(F.length("html") > 0)
             .select(_host(F.col("url")).alias("host"), "html")
             .mapInPandas(measure, ", ".join(f"{name} {kind}" for name, kind in _PARTS.items()))
             .groupBy("host", "outline", "part")
             .agg(F.sum("chars").alias("chars"), F.sum("starts").alias("starts"),
                  F.min("low").alias("low"), F.max("high").alias("high"),
                  F.sort_array(F.collect_list("wrapper")).alias("wrappers")))
    return (parts.withColumn("template", F.concat_ws(" ", "outline", "host"))
            .repartition("template").sortWithinPartitions("template", "part")
            .mapInPandas(infer, "host string, outline string, region string, "
                                "opened array<string>, wrapper string"))


def _host(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")))


def main_texts(pages: DataFrame) -> DataFrame:
    """Article text of every page, from the wrapper of its template.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. A page without text
    in the region that its wrapper names is read by a wrapper of its own. Null
    and empty pages have an empty text; pages without a url count as one host.
    """
    def add_outline(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["outline"] = [outline(source or "") for source in frame.html]
            yield frame

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for source, path, opened in zip(frame.pop("html"), frame.pop("region"),
                                            frame.pop("opened")):
                text = ""
                if source and path:
                    text = region_text(source, Region(path, frozenset(opened)))
                if source and not text:
                    text = region_text(source, article_region(infer_wrapper([source])))
                texts.append(text)
            frame["text"] = texts
            frame["n_chars"] = [len(t) for t in texts]
            yield frame

    wrappers = settled(template_wrappers(pages).drop("wrapper"), "wrappers")
    return (pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html",
                         _host(F.col("url")).alias("host"))
            .mapInPandas(add_outline, "page_id string, url string, html string, host string, "
                                      "outline string")
            .join(wrappers, ["host", "outline"], "left")
            .select("page_id", "url", "html", "region", "opened")
            .mapInPandas(extract, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every captured page."""
    return main_texts(read_corpus(spark, root, "pages"))
