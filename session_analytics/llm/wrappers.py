"""Main text of web pages through wrappers inferred for each host.

A page is a stream of tokens: sections opened and closed, and text slots. Repeats fold
into groups. The streams of a host are aligned one after the other into a union-free
regular expression, its wrapper: tokens that some pages lack become optional, repeated
ones groups, and texts that differ slots. The wrapper describes the host; it doesn't decide
what is main text. That follows from the sections around a slot and, on pages without an
article, from whether the slot's text varies on the host.
"""

from __future__ import annotations

import hashlib
import html
import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.llm.keys import broadcast_if_small, stored

LONGEST_REPEAT = 8

# Elements that start a new block of text; all others but sections are part of the line.
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr table ul ol dl hr address title".split())
_SECTIONS = set("html head body div section article main nav header footer aside form figure details dialog".split())
# Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|iframe|svg|select|textarea|button|object|canvas|math"
_TOKENS = re.compile(rf"<!--.*?(?:-->|$)|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|<[!?/][^>]*(?:>|$)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"[\s ]+")

_AROUND_TAGS = {"head", "nav", "footer", "aside", "form", "dialog"}
# Names such as "has-sidebar" or "layout--sidebar" say what a container holds, not what it is.
_AROUND_NAMES = re.compile(
    r"(?:^|\s)(?!(?:\S*[_-])?(?:has|have|with|without|no)[_-])(?:\S*[_-])?(?<!--)(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

_OWN_HEADER = re.compile(r"(?:^|(?<=\s))(?:\S*[_-])?(?:header|banner)(?=$|\s)", re.I)


def blocks(page: str) -> list[tuple[str, str, int]]:
    """(slot, text, characters in links) of each block of text, in page order.

    A slot is the path of sections around the block and the block's own element, such as
    `body/div.ad/p`. Character references are decoded and white space becomes single blanks.
    """
    out, path, element, parts, linked, in_link, at = [], [], "", [], 0, 0, 0

    def close():
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            out.append(("/".join([*path, element]), text, linked))
        parts.clear()
        linked = 0

    def text(upto: int):
        nonlocal linked
        if upto > at:
            parts.append(page[at:upto])
            linked += (upto - at) * bool(in_link)

    for token in _TOKENS.finditer(page):
        text(token.start())
        at = token.end()
        name = (token[3] or "").lower()
        if name in _SECTIONS:
            close()
            element = ""
            if token[2]:
                open_ = [k for k, p in enumerate(path) if re.split(r"[.]", p)[0] == name]
                del path[open_[-1] if open_ else len(path) :]
            else:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4] or ""))
                path.append(name + "." * bool(names) + re.sub(r"[/\d]+", "", names))
        elif name in _BLOCKS:
            close()
            element = "" if token[2] else name
        elif name == "a":
            in_link = not token[2]
        elif name in ("br", "img"):
            parts.append(" ")
    text(len(page))
    close()
    return out


def folded(tokens: list[str]) -> list[str]:
    """Tokens with each directly repeated run written once, as a group marked "+"."""
    out: list[str] = []
    for token in tokens:
        out.append(token.rstrip("+"))
        for size in range(1, LONGEST_REPEAT + 1):
            if len(out) >= 2 * size and [t.rstrip("+") for t in out[-size:]] == [t.rstrip("+") for t in out[-2 * size : -size]]:
                del out[-size:]
                out[-size:] = [t.rstrip("+") + "+" for t in out[-size:]]
                break
    return out


def aligned(wrapper: list[str], page: list[str]) -> list[str]:
    """The wrapper widened to match the page too: tokens that only one side has become optional ("?")."""
    bare = lambda tokens: [t.rstrip("+?") for t in tokens]
    marks = lambda t: {m for m in "+?" if m in t[-2:]}
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, bare(wrapper), bare(page), autojunk=False).get_opcodes():
        if kind == "equal":
            out += [w.rstrip("+?") + "".join(sorted(marks(w) | marks(p))) for w, p in zip(wrapper[a:b], page[c:d])]
        else:
            out += [t.rstrip("+?") + "".join(sorted(marks(t) | {"?"})) for t in [*wrapper[a:b], *page[c:d]]]
    return folded_optional(out)


def folded_optional(tokens: list[str]) -> list[str]:
    """Neighbouring copies of one optional token are one repeated optional token."""
    out: list[str] = []
    for token in tokens:
        if out and out[-1].rstrip("+?") == token.rstrip("+?"):
            out[-1] = token.rstrip("+?") + "+" + "?" * (out[-1].endswith("?") and token.endswith("?"))
        else:
            out.append(token)
    return out


@lru_cache(maxsize=1 << 14)
def around(slot: str) -> bool:
    """Whether the sections of a slot say that it surrounds the main text. An article's own header belongs to it."""
    inside = False
    for part in slot.split("/")[:-1]:
        tag, _, names = part.partition(".")
        if inside:
            names = _OWN_HEADER.sub(" ", names)
        if tag in _AROUND_TAGS or (tag == "header" and not inside) or (tag not in ("html", "body") and _AROUND_NAMES.search(names)):
            return True
        inside = inside or tag in ("article", "main")
    return slot.endswith("/title")


def main_slots(page: set[str], varied: frozenset[str]) -> set[str]:
    """Slots of a page that hold main text: those in an article if it has one, else those that vary on its host."""
    open_ = {s for s in page if not around(s)}
    for tag in ("article", "main"):
        if held := {s for s in open_ if re.search(rf"(?:^|/){tag}(?:[./]|$)", s)}:
            return held
    return open_ & varied


def described(held: list[tuple[str, str, int]]) -> list[dict]:
    """Each block's slot with a hash and the sizes of its text, and whether the slot is the first of its kind on the page."""
    seen: set[str] = set()
    return [{"slot": s, "text": hash_of(t), "chars": len(t), "linked": n, "first": not (s in seen or seen.add(s))} for s, t, n in held]


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, varied) from rows of (host, html): the expression as tokens, and its slots that vary and aren't mostly links."""
    kind = pa.list_(pa.struct([("slot", pa.string()), ("text", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64()), ("first", pa.bool_())]))

    @F.arrow_udf("array<struct<slot string, text long, chars long, linked long, first boolean>>")
    def slots(column: pa.Array) -> pa.Array:
        return pa.array([described(blocks(p.as_py() or "")) for p in column], kind)

    @F.arrow_udf("array<string>")
    def fold(column: pa.Array) -> pa.Array:
        return pa.array([folded(x) for x in column.to_pylist()], pa.list_(pa.string()))

    read = stored(pages.select("host", slots("html").alias("slots")))
    # Pages of one shape count once, so a busy host is no larger than its variety.
    shapes = read.select("host", fold(F.transform("slots", lambda s: s["slot"])).alias("shape")).groupBy("host", "shape").agg(F.count("*").alias("n"))

    def infer(batches):
        wrapper: list[str] = []
        host = None
        for batch in batches:
            for host, shape in zip(batch["host"].to_pylist(), batch["shape"].to_pylist()):
                wrapper = aligned(wrapper, shape) if wrapper else shape
        yield pa.RecordBatch.from_pydict({"host": pa.array([host], pa.string()), "wrapper": pa.array([wrapper], pa.list_(pa.string()))})

    wrappers = shapes.groupBy("host").applyInArrow(lambda t: pa.Table.from_batches(infer(t.sort_by([("n", "descending")]).to_batches())), "host string, wrapper array<string>")
    # A slot with one and the same text on all pages that have it belongs to the template, if these are several.
    # Copies of a page say nothing about its template, nor do repeats within a page.
    pages_apart = read.withColumn("page", F.xxhash64("slots")).dropDuplicates(["host", "page"])
    facts = (
        pages_apart.select("host", F.explode("slots").alias("s"))
        .groupBy("host", "s.slot")
        .agg(F.count_if("s.first").alias("n"), F.min("s.text").alias("low"), F.max("s.text").alias("high"), F.sum("s.chars").alias("chars"), F.sum("s.linked").alias("linked"))
        .select("host", F.struct("slot", "chars", "linked", ((F.col("low") == F.col("high")) & (F.col("n") > 1)).alias("constant")).alias("fact"))
        .groupBy(F.col("host").alias("of"))
        .agg(F.collect_list("fact").alias("facts"))
    )

    @F.arrow_udf("array<string>")
    def choose(wrapper: pa.Array, facts: pa.Array) -> pa.Array:
        held = [{t.rstrip("+?") for t in w} for w in wrapper.to_pylist()]
        return pa.array([[f["slot"] for f in fs if f["slot"] in w and not f["constant"] and 2 * f["linked"] <= f["chars"]] for w, fs in zip(held, facts.to_pylist())], pa.list_(pa.string()))

    return wrappers.join(facts, F.col("host") == F.col("of")).select("host", "wrapper", choose("wrapper", "facts").alias("varied"))


def hash_of(text: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "big")


def main_text(pages: DataFrame, url: str, page: str) -> DataFrame:
    """All rows and columns of `pages` with `main_text`, its blocks joined by line breaks.

    Null and empty pages, and pages without main text, have an empty one. Pages without a host
    in their address share a wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))
    wrappers = broadcast_if_small(stored(host_wrappers(pages.select(host.alias("host"), F.col(page).alias("html"))).select(F.col("host").alias("of"), "varied")))

    @F.arrow_udf("string")
    def extract(column: pa.Array, varied: pa.Array) -> pa.Array:
        out, known = [], {}
        for text, slots in zip(column, varied):
            names = tuple(slots.as_py() or ())
            held = blocks(text.as_py() or "")
            keep = main_slots({slot for slot, _, _ in held}, known.setdefault(names, frozenset(names)))
            out.append("\n".join(t for slot, t, _ in held if slot in keep))
        return pa.array(out, pa.string())

    whole = F.struct(*[F.col(c) for c in pages.columns])
    rows = pages.select(host.alias("host"), F.col(page).alias("html"), whole.alias("row")).join(wrappers, F.col("host") == F.col("of"), "left")
    return rows.select("row", extract("html", "varied").alias("main_text")).select("row.*", "main_text")
