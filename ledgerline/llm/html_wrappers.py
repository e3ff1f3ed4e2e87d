"""Main text of web pages through wrappers inferred per host.

A wrapper is a union-free regular expression over a host's pages: a nested sequence of
elements, each plain, optional or repeated, with text slots. It starts as one page and is
aligned with the next ones: elements missing on one side become optional, elements that recur
become a repeated group, and text that differs becomes a slot. Wrappers align with each other
in the same way, so each task folds its own pages and the results are merged per host.

The wrapper shows where a host keeps its article: inside ``article`` or ``main``, or else in
the element that holds most of the text that changes from page to page. Every page is then
read in whole: blocks in that place, without the parts whose element or class name says that
they are something else. Inside ``article`` or ``main`` nothing else is left out; elsewhere, text
that is the same on most pages of the host goes too, if it stands next to text that changes.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?=[a-zA-Z/!?])([/!?]?)([a-zA-Z][a-zA-Z0-9:-]*)?((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Elements without content, elements whose content is no markup, and elements inside a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title svg iframe object select".split())
#: Elements whose content is plain characters up to the closing tag, whatever it looks like.
CHARACTERS = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in "script style textarea title iframe".split()}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Open elements that end where another one of these begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements, and words in class names, ids and roles, that mark what is not the article.
NOT_ARTICLE = set("nav header footer aside form button dialog menu head".split())
NOT_ARTICLE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs header"
    " footer sidebar aside related recommended cookie cookies consent notice alert popup modal newsletter subscribe signup login share sharing social"
    " comment comments respond replies disqus widget toolbar pagination pager complementary contentinfo search".split()
)
MAIN = ("article", "main")
#: Levels of elements that a wrapper tells apart. Deeper ones still end a block, and still hide what is not the article.
DEEPEST = 150
#: Pages that a text must be the same on to count as part of the template, besides half of the host's pages.
SAME_ON = 3
_SALTS = 32


@dataclass
class Element:
    name: str
    children: list["Element | str"] = field(default_factory=list)


def parse(page: str | None) -> Element:
    """The page's block elements with their text; inline markup is dropped, and loose ends are closed."""
    root = Element("page")
    stack, skip_until = [root], None
    page, at = page or "", 0
    while token := TOKEN.match(page, at):
        at = token.end()
        slash, tag, rest = token.group(1), (token.group(2) or "").lower(), token.group(3)
        if slash == "" and tag in CHARACTERS and not rest.endswith("/"):
            closing = CHARACTERS[tag].search(page, at)
            at = closing.start() if closing else len(page)
        if skip_until:
            if slash == "/" and tag == skip_until:
                skip_until = None
            continue
        if slash is None:
            if not token.group().startswith("<!"):
                stack[-1].children.append(token.group())
        elif not tag:
            if not slash and token.group() != "<" and not token.group().startswith("</"):
                stack[-1].children.append(token.group())
        elif slash == "/":
            if tag not in INLINE and tag not in VOID and any(e.name.split(".")[0] == tag for e in stack[1:]):
                while stack.pop().name.split(".")[0] != tag:
                    pass
                if len(stack) > DEEPEST:
                    stack[-1].children.append(Element("gap"))
        elif slash or tag in INLINE:
            continue
        elif tag in VOID:
            if tag in ("br", "hr"):
                stack[-1].children.append(" ")
        elif tag in RAW:
            skip_until = None if rest.endswith("/") else tag
        else:
            open_tag = stack[-1].name.split(".")[0]
            while open_tag in ENDED_BY and (ENDED_BY[open_tag] is None or tag in ENDED_BY[open_tag]):
                stack.pop()
                open_tag = stack[-1].name.split(".")[0]
            words = sorted({w for found in NAMES.findall(rest) for w in re.split(r"[^a-z]+", "".join(found).lower()) if w})
            element = Element(".".join([tag, *words]))
            if len(stack) <= DEEPEST:
                stack[-1].children.append(element)
            elif is_article_part(element.name):
                stack[-1].children.append(Element("gap"))
                element.children = stack[-1].children
            if not rest.endswith("/"):
                stack.append(element)
    return root


def is_article_part(name: str) -> bool:
    tag, *words = name.split(".")
    return tag not in NOT_ARTICLE and (tag in (*MAIN, "body", "html") or NOT_ARTICLE_NAMES.isdisjoint(words))


def clean(pieces: list[str]) -> str:
    return " ".join(html.unescape("".join(pieces)).split())


def blocks(element: Element) -> Iterator[tuple[Element, str]]:
    """The element's own runs of text, each up to the next element inside it."""
    run: list[str] = []
    for child in element.children:
        if isinstance(child, str):
            run.append(child)
        else:
            if text := clean(run):
                yield element, text
            run = []
            yield from blocks(child)
    if text := clean(run):
        yield element, text


def expression(element: Element) -> dict:
    """A page's own expression. Keys: n(ame), p(ages), o(ptional), r(epeated), t(ext), v(ariable size), c(hildren).

    ``t`` is the text of an element that always says the same, or None for a slot.
    """
    own = clean([c if isinstance(c, str) else " " for c in element.children])
    node = {"n": element.name, "p": 1, "o": False, "r": False, "t": own[:200], "v": len(own), "c": []}
    for child in element.children:
        if not isinstance(child, str) and is_article_part(child.name):
            node["c"] = align(node["c"], [expression(child)], same_page=True)
    return node


def align(left: list[dict], right: list[dict], same_page: bool = False) -> list[dict]:
    """Two sequences as one. Within a page, an element that recurs makes a repeated group."""
    places = {node["n"]: i for i, node in enumerate(left)}
    merged, after = list(left), {}
    last = len(left) - 1 if same_page else -1
    for node in right:
        if node["n"] in places:
            last = places[node["n"]]
            merged[last] = _one(merged[last], node, same_page)
        else:
            after.setdefault(last, []).append(node if same_page else node | {"o": True})
    if not same_page:
        there = {node["n"] for node in right}
        merged = [node if node["n"] in there else node | {"o": True} for node in merged]
    out = after.get(-1, [])
    for i, node in enumerate(merged):
        out += [node, *after.get(i, [])]
    return out


def _one(a: dict, b: dict, same_page: bool = False) -> dict:
    return {
        "n": a["n"], "p": a["p"] if same_page else a["p"] + b["p"], "o": a["o"] or b["o"], "r": a["r"] or b["r"] or same_page,
        "t": a["t"] if a["t"] == b["t"] else None, "v": a["v"] + b["v"], "c": align(a["c"], b["c"], same_page),
    }


def _changing(node: dict) -> int:
    return (node["v"] if node["t"] is None else 0) + sum(map(_changing, node["c"]))


def article_place(wrapper: dict) -> tuple[list[str], bool]:
    """The path of names to the host's article, and whether text that never changes is template there."""
    def is_main(name: str) -> bool:
        tag, *words = name.split(".")
        return tag in MAIN or "main" in words

    def marked(node: dict) -> bool:
        return is_main(node["n"]) or any(map(marked, node["c"]))

    path, node = [], wrapper
    while node["c"]:
        inner = [c for c in node["c"] if marked(c)]
        best = max(inner or node["c"], key=lambda c: (_changing(c), c["v"]))
        if node["n"].split(".")[0] in MAIN:
            break
        if not inner and (best["r"] or not best["c"] or 2 * _changing(best) <= _changing(node)):
            break
        path.append(best["n"])
        node = best
    return path, _changing(node) > 0 and not any(map(is_main, path))


def fixed_texts(wrapper: dict) -> set[str]:
    """Texts that are the same on at least half of the host's pages."""
    least = max(SAME_ON, wrapper["p"] / 2)

    def fixed(node: dict) -> set[str]:
        own = {node["t"]} if node["t"] and node["p"] >= least and node["v"] <= 200 * node["p"] else set()
        return own.union(*map(fixed, node["c"]))

    return fixed(wrapper)


def extract(page: str | None, wrapper: dict) -> str:
    """The page's article: its blocks of text, joined by line feeds."""
    path, changes = article_place(wrapper)
    return _extract(page, path, fixed_texts(wrapper) if changes else set())


def _extract(page: str | None, path: list[str], fixed: set[str]) -> str:
    places = [parse(page)]
    for name in path:
        inner = [c for place in places for c in place.children if not isinstance(c, str) and c.name == name]
        if not inner:  # this page is built in another way: read what it has from here on
            break
        places = inner
    return "\n".join(text for place in places for text in _article_blocks(place) if text not in fixed)


def _article_blocks(element: Element) -> Iterator[str]:
    kept = Element(element.name, [])
    def prune(source: Element, target: Element) -> Element:
        for child in source.children:
            if isinstance(child, str):
                target.children.append(child)
            elif is_article_part(child.name):
                target.children.append(prune(child, Element(child.name)))
            else:
                target.children.append(Element("gap"))
        return target

    for _, text in blocks(prune(element, kept)):
        yield text


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` as JSON from ``pages(host, html)``. A wrapper has each name once per level, so it stays small."""
    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, dict] = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["html"]):
                own = expression(parse(page))
                found[host] = _one(found[host], own) if host in found else own
        if found:
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        wrappers = [json.loads(w) for w in sorted(frame["wrapper"])]
        merged = wrappers[0]
        for other in wrappers[1:]:
            merged = _one(merged, other)
        return pd.DataFrame({"host": [frame["host"].iloc[0]], "wrapper": [json.dumps(merged)]})

    partial = pages.mapInPandas(fold, "host string, wrapper string").withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(_SALTS)))
    kind = "host string, wrapper string"
    return partial.groupBy("host", "salt").applyInPandas(merge, kind).groupBy("host").applyInPandas(merge, kind)


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id, url, text)`` for every page. Null, empty and text-free pages give an empty text.

    White space inside a block becomes one space. Pages without a host in their url share one
    wrapper. Rows with null or repeated ids are read like any others.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(url_column, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
    )
    wrappers = infer_wrappers(rows.select("host", "html"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[list[str], set[str]]] = {}
        for frame in frames:
            texts = []
            for page, wrapper in zip(frame["html"], frame["wrapper"]):
                if wrapper not in known:
                    node = json.loads(wrapper)
                    path, changes = article_place(node)
                    known[wrapper] = path, fixed_texts(node) if changes else set()
                texts.append(_extract(page, *known[wrapper]))
            yield frame[["id", "url"]].assign(text=texts)

    kind = rows.schema["id"].dataType.simpleString()
    read = rows.join(wrappers, "host").select("id", "url", "html", "wrapper").mapInPandas(run, f"id {kind}, url string, text string")
    return read.withColumnsRenamed({"id": id_column, "url": url_column})
