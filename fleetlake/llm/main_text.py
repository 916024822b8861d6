"""Extracts the main text of web pages with wrappers inferred for each host (RoadRunner).

Pages of one host come from the same templates. A wrapper is a regular
expression without alternatives that all pages of a host match: fixed texts,
slots for texts that vary, and groups that may be missing or repeat. It is
inferred by aligning token streams one after another. Where two texts in the same
part of the page differ, they become a slot; other differing stretches become
optional, and stretches that follow each other equally become one repeated group. A
token is a text block with the parts of the page around it.

Texts that at most half of a host's pages have are slots from the start. So most pages
reduce to few distinct structures, which are counted before they meet. They are
merged in two steps, first within shares of a host and then across them.

The main text of a page is all its text outside of menus, footers and the like, but for
the texts that the wrapper has fixed on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources import storage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|object|select)\b.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|<[!?][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without an end tag, and elements that stay inside a text block.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that open parts of a page; only these make up a block's path.
PARTS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "head", "table", "ul", "ol", "dl",
         "figure", "dialog", "menu", "button", "fieldset", "details", "center", "td"}
#: Parts that never hold the main text, by element and by words in their class, id or role.
BESIDE = {"nav", "footer", "aside", "form", "head", "dialog", "menu", "button", "fieldset"}
BESIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|respond|related|recommended|share|sharing|social|widget"
    r"|pagination|pager|login|signup|search|toolbar|complementary|contentinfo|alert)(?:$|[\s_-])", re.I)
BESIDE_OUTSIDE = re.compile(r"(?:^|[\s_-])(?:header|footer|masthead|top|bottom)(?:$|[\s_-])", re.I)
#: Characters with a meaning in paths and wrappers.
MARKS = re.compile(r"[/()+?#=]")
SPACE = re.compile(r"\s+")
CUT_OFF = re.compile(r"<[/!?a-zA-Z][^<>]*+\Z")

#: Longest group of tokens that is looked for as repeated.
GROUP = 12
SHARES = 16
#: Different pages that a host needs before texts they share count as its template's.
PAGES = 5


def blocks(html: str) -> Iterator[tuple[str, str, bool]]:
    """Text blocks of a page in order: path of parts, text, and whether a part stands beside the main text."""
    html = CUT_OFF.sub("", html)
    open_: list[tuple[str, str, bool]] = []
    text: list[str] = []
    at, met = 0, False

    def closed() -> Iterator[tuple[str, str, bool]]:
        whole = SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if whole:
            yield "/".join(label for _, label, _ in open_), whole, any(beside for _, _, beside in open_)

    for token in TOKEN.finditer(html):
        text.append(html[at:token.start()])
        at = token.end()
        ends, tag, more = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        yield from closed()
        if tag not in PARTS:
            continue
        if ends:
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == tag), None)
            if depth is not None:
                del open_[depth:]
        elif not more.rstrip().endswith("/"):
            main = tag in ("article", "main")
            names = " ".join(a or b or c for a, b, c in NAMES.findall(more))
            inside = any(t in ("article", "main") for t, _, _ in open_)
            beside = tag not in ("html", "body") and bool(
                tag in BESIDE or BESIDE_NAMES.search(names) or not (inside or main) and (tag == "header" or BESIDE_OUTSIDE.search(names)))
            if main and not met:
                met = True
                while open_ and any(b for _, _, b in open_):
                    open_.pop()
            label = tag + "".join(f".{n}" for n in sorted(set(re.sub("[0-9]+", "0", names).split()))[:3])
            open_.append((tag, MARKS.sub("_", label), beside))
    text.append(html[at:])
    yield from closed()


def folded(tokens: list[str]) -> list[str]:
    """Neighbouring equal groups as one repeated group."""
    for size in range(1, GROUP + 1):
        out, k = [], 0
        while k < len(tokens):
            group, times = tokens[k:k + size], 1
            while len(group) == size and tokens[k + times * size:k + (times + 1) * size] == group:
                times += 1
            if times > 1:
                out.append(group[0] if size == 1 and group[0].endswith("+") else f"({' '.join(group)})+")
                k += times * size
            else:
                out.append(tokens[k])
                k += 1
        tokens = out
    return tokens


def _bare(token: str) -> str:
    """A token without its marks for optional and repeated."""
    while token[-1:] in "?+":
        token = token[:-1]
    return token[1:-1] if token[:1] == "(" else token


def _slot(a: str, b: str) -> str | None:
    """The slot for two different texts in the same part of a page."""
    part = a.partition("=")[0].removesuffix("#")
    return f"{part}#" if " " not in a + b and part == b.partition("=")[0].removesuffix("#") else None


def aligned(wrapper: list[str], page: list[str]) -> list[str]:
    """The shortest wrapper found that matches what both match: common tokens stay, differing texts become slots, others optional."""
    a, b = [_bare(t) for t in wrapper], [_bare(t) for t in page]
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if a[i] == b[j] else max(common[i + 1][j], common[i][j + 1])
    marked = lambda token, marks: (f"({token})" if " " in token or "+" in marks else token) + marks
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            marks = {m for t in (wrapper[i], page[j]) for m in "+?" if m in t[len(t.rstrip("+?")):]}
            out.append(marked(a[i], "".join(sorted(marks))))
            i, j = i + 1, j + 1
        elif i < len(a) and j < len(b) and common[i + 1][j + 1] == common[i][j] and (slot := _slot(a[i], b[j])):
            marks = {m for t in (wrapper[i], page[j]) for m in "+?" if m in t[len(t.rstrip("+?")):]}
            out.append(marked(slot, "".join(sorted(marks))))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and common[i + 1][j] >= common[i][j + 1]:
            out.append(marked(a[i], "+?" if "+" in wrapper[i][-2:] else "?"))
            i += 1
        else:
            out.append(marked(b[j], "+?" if "+" in page[j][-2:] else "?"))
            j += 1
    return folded(out)


def _fixed(path: str, text: str) -> str:
    return f"{path}={blake2b(text.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


def template(wrapper: list[str]) -> list[str]:
    """Tokens of the fixed texts that every page has."""
    whole = re.sub(r"[^\s()+?]+\?", "", " ".join(wrapper))
    while "(" in whole:
        whole = re.sub(r"\(([^()]*)\)\+?(\??)", lambda m: "" if m[2] else m[1], whole)
    return sorted({t for t in whole.split() if "=" in t})


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [[f"{path}-" if beside else _fixed(path, text) for path, text, beside in blocks(h or "")] for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(found, pa.list_(pa.string()))], ["host", "tokens"])


def _structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for tokens, shared in zip(batch.column("tokens").to_pylist(), batch.column("shared").to_pylist()):
            known = set(shared)
            found.append(folded([t if t in known or "=" not in t else t.partition("=")[0] + "#" for t in tokens]))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.string()))], ["host", "tokens"])


def _merged(rows: pd.DataFrame) -> list[str]:
    wrapper: list[str] = []
    for k, tokens in enumerate(sorted((list(t) for t in rows["tokens"]), key=lambda t: (-len(t), t))):
        wrapper = aligned(wrapper, tokens) if k else tokens
    return wrapper


def wrappers(pages: DataFrame) -> DataFrame:
    """For each host with enough pages its wrapper, as a list of tokens, and its fixed texts. ``pages`` has host and html."""
    found = pages.select("host", "html").mapInArrow(_tokens, "host string, tokens array<string>")
    found = storage.stored(found.where(F.size("tokens") > 0).distinct(), "structures")
    hosts = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= PAGES)
    texts = found.select("host", F.explode(F.array_distinct("tokens")).alias("token")).where(F.col("token").contains("="))
    shared = texts.groupBy("host", "token").agg(F.count("*").alias("n")).where(F.col("n") > 1).join(hosts, "host").where("2 * n > pages")
    shared = storage.stored(shared.groupBy("host").agg(F.collect_list("token").alias("shared")), "structures")
    distinct = found.join(shared, "host").select("host", "tokens", "shared").mapInArrow(_structures, "host string, tokens array<string>").distinct()
    share = F.pmod(F.xxhash64("tokens"), F.lit(SHARES)).cast("int").alias("share")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "tokens": [_merged(rows)]})

    def merge_host(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = _merged(rows)
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [wrapper], "template": [template(wrapper)]})

    shares = distinct.select("host", "tokens", share).groupBy("host", "share").applyInPandas(merge, "host string, tokens array<string>")
    return shares.groupBy("host").applyInPandas(merge_host, "host string, wrapper array<string>, template array<string>")


def page_text(html: str, fixed: list[str] | None) -> str:
    """All text blocks that aren't beside the main text or fixed for the host; a page with fixed texts only keeps them."""
    found = [(path, text) for path, text, beside in blocks(html) if not beside]
    known = set(fixed or ())
    varying = [text for path, text in found if _fixed(path, text) not in known] if known else []
    return "\n".join(varying or [text for _, text in found])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [page_text(h or "", t) for h, t in zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """Every page's main text, its blocks joined by line breaks, and the text's length in characters.

    ``pages`` has page_id, url and html (null: empty); other columns are ignored.
    Pages without a readable url count as one host. A page without main text gives
    an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).withColumn("host", host)
    known = storage.stored(wrappers(rows).select("host", "template"), "wrappers")
    return rows.join(known, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")
