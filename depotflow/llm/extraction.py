"""Main text of web pages, by wrappers inferred from the pages of each host."""

from __future__ import annotations

import html
import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import run_folder

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong "
                   "strike sub sup time tt u var wbr".split())
OWN_BLOCKS = INLINE | {"#text", "p", "blockquote", "pre", "ul", "ol"}  # text in these counts in full for the element around them
CLOSED_BY_BLOCK = frozenset(["p"])  # a paragraph ends where the next block begins
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
# Elements and names that mark what surrounds an article.
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
ASIDE_WORDS = ("ad|ads|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|comments|complementary|consent|contentinfo|cookie|cookies|"
               "disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|popup|promo|promotion|related|reply|search|share|"
               "sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget")
# Whole names: "main-nav" and "share-buttons" mark an aside, "no-sidebar" and "share-price" do not.
_NAME = ("(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile)-)*(?:{0})"
         "(?:-(?:{0}|area|articles|bar|block|box|buttons|container|content|form|inner|item|items|left|links|list|posts|right|section|top|wrapper))*")
ASIDE_NAME = re.compile(_NAME.format(ASIDE_WORDS))
HEADER_NAME = re.compile(_NAME.format("header"))
MAIN_NAMES = frozenset(["main", "main-content", "content-main"])
MAX_PERIOD = 3  # elements of a repeated group
MAX_DEPTH = 150  # elements within each other that a wrapper tells apart
MAX_PARTS = 48  # parts of an element whose order a wrapper keeps; more become one group in any order
MAX_KINDS = 96  # kinds of elements in such a group; beyond these only tags count, not names
ANY_ORDER = "(*)"
SURE_PAGES = 8  # a text is part of the template if so many pages, and most of the host, share it while others differ as often


@dataclass(slots=True)
class Node:
    """An element, text or repeated group of a wrapper, with what it held on the pages seen."""

    key: str
    kids: list = field(default_factory=list)
    pages: int = 1
    repeated: bool = False
    optional: bool = False
    chars: int = 0
    linked: int = 0
    values: frozenset = frozenset()  # hashes of up to SURE_PAGES different texts

    def expression(self) -> str:
        """The wrapper as a regular expression over tags, with ``#`` for a text that varies."""
        if self.key == "#text":
            inner = "#" if len(self.values) > 1 or self.repeated else "text"
        else:
            inner = "".join(k.expression() for k in self.kids)
            inner = f"<{self.key}>{inner}</{self.key.split('.')[0]}>" if self.key[0] != "(" else inner
        mark = "+" * (self.repeated or self.key == ANY_ORDER) + "?" * self.optional
        return f"({inner}){mark}" if mark else inner


def element_key(tag: str, rest: str) -> str:
    """The tag and its whole class names, id and role, without numbers and the modifiers after ``--``."""
    names = {"-".join(re.findall(r"[a-z]+", name.partition("--")[0])) for m in NAMES.finditer(rest)
             for name in (m[1] or m[2] or m[3] or "").lower().split()} if "=" in rest else ()
    return ".".join([tag.lower(), *sorted(filter(None, names))])


@lru_cache(maxsize=65536)
def is_aside(key: str, scope: str = "") -> bool:
    """Whether an element surrounds the article; ``scope`` is the ``article`` or ``main`` that it lies in.

    A header in one of these holds the title.  An ``article`` is an aside only
    inside another, as a comment is.
    """
    tag, *names = key.split(".")
    if tag in ("page", "html", "body", "main") or tag == "article" != scope:
        return False
    if tag in ASIDE_TAGS or any(map(ASIDE_NAME.fullmatch, names)):
        return True
    return not scope and (tag == "header" or any(map(HEADER_NAME.fullmatch, names)))


def scope_of(key: str, scope: str) -> str:
    """The ``article``, else ``main``, that holds what lies in this element."""
    tag = key.split(".")[0]
    return tag if tag == "article" or tag == "main" and not scope else scope


def events(page: str) -> Iterator[tuple[str, str]]:
    """("open", key), ("close", tag) and ("text", text) with missing end tags supplied; comments and scripts are left out.

    What lies deeper than ``MAX_DEPTH`` elements counts as part of the element at
    that depth; it is still cut into blocks.
    """
    stack: list[str] = []
    deeper: list[str] = []
    for m in TOKEN.finditer(page):
        if m["text"] is not None:
            yield "text", m["text"]
            continue
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if m["close"] and tag in deeper:
            while deeper.pop() != tag:
                pass
            yield from (("open", tag), ("close", tag))
            continue
        if m["close"]:
            deeper.clear()
            if tag in stack:
                while stack:
                    last = stack.pop()
                    yield "close", last
                    if last == tag:
                        break
            continue
        if len(stack) >= MAX_DEPTH:
            if tag not in EMPTY:
                deeper = [*deeper[-MAX_DEPTH:], tag]
            yield from (("open", element_key(tag, m["rest"])), ("close", tag))
            continue
        if tag not in INLINE:
            ends = CLOSED_BY_BLOCK | {tag} if tag in CLOSED_BY_SAME else CLOSED_BY_BLOCK
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k] in ends or stack[k] not in INLINE), -1)
            if depth >= 0 and stack[depth] in ends:
                while len(stack) > depth:
                    yield "close", stack.pop()
        yield "open", element_key(tag, m["rest"])
        if tag in EMPTY:
            yield "close", tag
        else:
            stack.append(tag)
    while stack:
        yield "close", stack.pop()


def merge(a: Node, b: Node, same_page: bool = False) -> Node:
    """One node for two of the same key: what only one has becomes optional, texts that differ become a slot."""
    return Node(a.key, align(a.kids, b.kids, same_page), max(a.pages, b.pages) if same_page else a.pages + b.pages, a.repeated or b.repeated,
                a.optional or b.optional, a.chars + b.chars, a.linked + b.linked,
                a.values if len(a.values) >= SURE_PAGES else a.values | b.values)


def align(a: list[Node], b: list[Node], same_page: bool = False) -> list[Node]:
    """Walk two token streams together; at a mismatch skip, as optional, the shorter stretch to the next match.

    Streams of more than ``MAX_PARTS`` parts lose their order, so that a wrapper
    does not grow with every page that puts its parts differently.
    """
    if max(len(a), len(b)) > MAX_PARTS or any(side and side[0].key == ANY_ORDER for side in (a, b)):
        return any_order(a, b, same_page)
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i].key == b[j].key:
            out.append(merge(a[i], b[j], same_page))
            i, j = i + 1, j + 1
            continue
        ahead_a = next((k for k in range(i + 1, len(a)) if a[k].key == b[j].key), len(a) + len(b))
        ahead_b = next((k for k in range(j + 1, len(b)) if b[k].key == a[i].key), len(a) + len(b))
        if ahead_a - i <= ahead_b - j and ahead_a < len(a):
            out += a[i:ahead_a]
            skipped, i = ahead_a - i, ahead_a
        else:
            stop = ahead_b if ahead_b < len(b) else j + 1
            out += b[j:stop]
            skipped, j = stop - j, stop
        for node in out[-skipped:]:
            node.optional = True
    for node in [*a[i:], *b[j:]]:
        node.optional = True
        out.append(node)
    return out if len(out) <= MAX_PARTS else any_order(out, [], True)


def any_order(a: list[Node], b: list[Node], same_page: bool = False) -> list[Node]:
    """One repeated group that holds every kind of part of both streams once, each optional."""
    def kinds(side: list[Node], only_tags: bool) -> dict[str, Node]:
        found: dict[str, Node] = {}
        rest = side[::-1]
        while rest:
            node = rest.pop()
            if node.key[0] == "(":
                for kid in node.kids:
                    kid.repeated |= node.repeated
                rest += node.kids[::-1]
                continue
            key = node.key.split(".")[0] if only_tags else node.key
            if key != node.key:
                node = replace(node, key=key)
            if key in found:
                found[key] = merge(found[key], node, True)
                found[key].repeated = True
            else:
                found[key] = node
            found[key].optional = True
        return found

    for only_tags in (False, True):
        parts, more = kinds(a, only_tags), kinds(b, only_tags)
        if len(parts.keys() | more.keys()) <= MAX_KINDS:
            break
    for key, node in more.items():
        parts[key] = merge(parts[key], node, same_page) if key in parts else node
    return [Node(ANY_ORDER, [*parts.values()])]


def fold(kids: list[Node]) -> list[Node]:
    """Replace runs of one to three elements that follow each other again by a repeated group."""
    out: list[Node] = []
    for kid in kids:
        out.append(kid)
        for period in range(1, MAX_PERIOD + 1):
            block = out[-period:]
            before = out[-period - 1] if len(out) > period else None
            name = "(" + " ".join(k.key for k in block) + ")"
            if period == 1 and before is not None and before.key == kid.key:
                out[-2:] = [merge(before, kid, True)]
                out[-1].repeated = True
                break
            if period > 1 and before is not None and before.key == name:
                before.kids = align(before.kids, block, True)
                del out[-period:]
                break
            if period > 1 and len(out) >= 2 * period and all(x.key == y.key for x, y in zip(out[-2 * period:-period], block)):
                out[-2 * period:] = [Node(name, align(out[-2 * period:-period], block, True), repeated=True)]
                break
    return out if len(out) <= MAX_PARTS else any_order(out, [], True)


def page_wrapper(page: str) -> Node:
    """The wrapper of a single page: its elements and texts, with repeated groups folded."""
    root, links = Node("page"), 0
    stack = [root]
    for kind, value in events(page):
        if kind == "open":
            stack.append(Node(value))
            links += value.split(".")[0] == "a"
        elif kind == "close":
            node = stack.pop()
            node.kids = fold(node.kids)
            node.chars, node.linked = (sum(getattr(k, name) for k in node.kids) for name in ("chars", "linked"))
            links -= value == "a"
            stack[-1].kids.append(node)
        elif text := " ".join(value.split()):
            stack[-1].kids.append(Node("#text", chars=len(text), linked=len(text) * (links > 0),
                                       values=frozenset([xxhash.xxh64_intdigest(text)])))
    root.kids = fold(root.kids)
    return root


def is_main(key: str) -> bool:
    return not MAIN_NAMES.isdisjoint(key.split("."))


def decisions(wrapper: Node) -> dict[str, float | None]:
    """What the wrapper tells about each path of elements: how much article text a page with this path holds there.

    This is the unlinked text directly in the element, without texts of the
    template; ``None`` where there is nothing but these.  ``article_elements``
    finds the article by it.
    """
    texts: list[tuple[str, Node, bool]] = []
    paths: set[str] = set()

    def visit(node: Node, path: str, scope: str, repeated: bool) -> None:
        if node.key == "#text":
            texts.append((path, node, repeated))
            return
        if node.key[0] != "(":
            if is_aside(node.key, scope):
                return
            path, scope = f"{path}/{node.key}", scope_of(node.key, scope)
            paths.add(path)
        for kid in node.kids:
            visit(kid, path, scope, repeated or node.repeated or kid.repeated)

    visit(wrapper, "", "", False)
    varied = max((len(node.values) for _, node, _ in texts), default=0)
    sums: dict[str, int] = {}
    pages: dict[str, int] = {}
    for path, node, repeated in texts:
        shared = len(node.values) == 1 and node.pages >= max(SURE_PAGES, wrapper.pages / 2) and not repeated
        if not (shared and varied >= SURE_PAGES):
            sums[path] = sums.get(path, 0) + node.chars - 2 * node.linked
            pages[path] = max(pages.get(path, 0), node.pages)
    return {path: round(sums[path] / pages[path], 1) if path in sums else None for path in sorted(paths)}


def heaviest(weights: dict[str, float]) -> str:
    """The element with most text in its own blocks, given the text directly in each path."""
    total: dict[str, float] = {}
    for path, weight in weights.items():
        kid = "#text"
        while path:
            above, _, key = path.rpartition("/")
            tag = key.split(".")[0]
            if tag not in INLINE and tag != "p":
                total[path] = total.get(path, 0) + weight * (1.0 if kid in OWN_BLOCKS else 0.4)
            path, kid = above, tag
    return max(total, key=lambda p: (total[p], -len(p), p), default="")


def article_elements(keys: list[str], parents: list[int], paths: list[str], chars: list[int], aside: list[bool],
                     weights: dict[str, float | None]) -> set[int]:
    """The elements of a page that hold its article, given the text directly in each element.

    Only places where the wrapper has text slots count, unless the page has
    more template text than that.  Of these places, ``article`` elements come
    first, then ``main``, then the path to which the wrapper gives most text.
    What encloses the article is no longer marked in ``aside``, whatever its name.
    """
    tags = [key.split(".")[0] for key in keys]

    def free(i: int) -> None:
        while i:
            aside[i] = False
            i = parents[i]

    def texts(chars: list[int]) -> tuple[list[int], list[bool]]:
        """The text in each element without the asides below it, and whether the element lies in an aside."""
        held, outside = [*chars], [False]
        for i in range(len(keys) - 1, 0, -1):
            held[parents[i]] += held[i] * (not aside[i])
        for i in range(1, len(keys)):
            outside.append(outside[parents[i]] or aside[i])
        return held, outside

    for i, tag in enumerate(tags):
        if tag == "main":
            free(i)
    slots = [n if weights.get(path, n) is not None else 0 for path, n in zip(paths, chars)]
    if 2 * texts(slots)[0][0] >= texts(chars)[0][0]:
        chars = slots
    held, outside = texts(chars)
    if frames := [i for i, tag in enumerate(tags) if tag == "form" and tags[parents[i]] == "body" and held[i] > held[0]]:
        free(frames[0])  # some sites put the whole page in a form
        held, outside = texts(chars)
    articles = [i for i, tag in enumerate(tags) if tag == "article" and held[i]]
    if found := {i for i in articles if not outside[i]}:
        return found
    if found := {i for i, key in enumerate(keys) if held[i] and not outside[i] and is_main(key)}:
        return found
    if len(articles) == 1 and held[articles[0]] > held[0]:
        above = articles[0]
        while above and tags[above] not in ASIDE_TAGS and tags[above] != "header":
            above = parents[above]
        if not above:
            free(articles[0])
            return {*articles}
    own: dict[str, float] = {}
    for path, n, out in zip(paths, chars, outside):
        if n and not out:
            own[path] = own.get(path, 0) + n
    best = heaviest({path: weights[path] for path in own if (weights.get(path) or 0) > 0} or own)
    found = {i for i, path in enumerate(paths) if path == best}
    above = {parents[i] for i in found}
    if len(found) > 1 and len(above) == 1 and tags[min(above)] not in ("page", "html", "body"):
        return above  # a row of equal sections belongs to the article around them
    return found


def main_text(page: str, weights: dict[str, float | None]) -> str:
    """The article's blocks, two line breaks between them, white space in each made single."""
    seen = list(events(page))
    keys, parents, paths, chars, aside, scopes, now = ["page"], [0], ["/page"], [0], [False], [""], 0
    for kind, value in seen:
        if kind == "open":
            keys.append(value)
            parents.append(now)
            path = f"{paths[now]}/{value}"
            if path not in weights and (bare := f"{paths[now]}/{value.split('.')[0]}") in weights:
                path = bare
            paths.append(path)
            chars.append(0)
            aside.append(is_aside(value, scopes[now]))
            scopes.append(scope_of(value, scopes[now]))
            now = len(keys) - 1
        elif kind == "close":
            now = parents[now]
        else:
            chars[now] += len(value.strip())
    chosen = article_elements(keys, parents, paths, chars, aside, weights)
    inside, outside = [0 in chosen], [False]
    for i in range(1, len(keys)):
        inside.append(i in chosen or inside[parents[i]])
        outside.append(aside[i] or outside[parents[i]])
    blocks, block, now, last = [], [], 0, 0

    def end_block() -> None:
        if text := " ".join("".join(block).split()):
            blocks.append(text)
        block.clear()

    for kind, value in seen:
        if kind == "text":
            if inside[now] and not outside[now]:
                block.append(html.unescape(value))
            continue
        tag = value.split(".")[0]
        if tag == "br":
            block.append(" ")
        elif tag not in INLINE:
            end_block()
        if kind == "open":
            now = last = last + 1
        else:
            now = parents[now]
    end_block()
    return "\n\n".join(blocks)


@lru_cache(maxsize=4096)
def known_rules(rules: str) -> dict:
    return json.loads(rules)


def infer_wrappers(pages: DataFrame, spread: int = 64) -> DataFrame:
    """A wrapper for each ``host`` from all of its pages (column ``html``): ``expression`` and ``rules``.

    Every task first folds its own pages into one wrapper per host, so a host
    with a large share of all pages sends no more than others; the partial
    wrappers are merged in up to ``spread`` groups per host, then in one.
    """
    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Node] = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["html"]):
                own = page_wrapper(page)
                known[host] = merge(known[host], own) if host in known else own
            if len(known) > 20_000:
                yield packed(known)
                known = {}
        if known:
            yield packed(known)

    def packed(known: dict[str, Node]) -> pd.DataFrame:
        part = TaskContext.get().partitionId() % spread
        return pd.DataFrame({"host": known.keys(), "part": part, "wrapper": [pickle.dumps(w) for w in known.values()]})

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host = part = wrapper = None
        for frame in frames:
            for row in frame.itertuples(index=False):
                other = pickle.loads(row.wrapper)
                if (row.host, row.part) == (host, part):
                    wrapper = merge(wrapper, other)
                    continue
                if wrapper is not None:
                    yield pd.DataFrame({"host": [host], "part": 0, "wrapper": [pickle.dumps(wrapper)]})
                host, part, wrapper = row.host, row.part, other
        if wrapper is not None:
            yield pd.DataFrame({"host": [host], "part": 0, "wrapper": [pickle.dumps(wrapper)]})

    def decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [pickle.loads(w) for w in frame["wrapper"]]
            yield pd.DataFrame({"host": frame["host"], "expression": [w.expression() for w in found],
                                "rules": [json.dumps(decisions(w)) for w in found]})

    schema = "host string, part int, wrapper binary"
    rows = pages.mapInPandas(learn, schema)
    for _ in range(2):
        rows = rows.repartition("host", "part").sortWithinPartitions("host", "part").mapInPandas(combine, schema)
    return rows.mapInPandas(decide, "host string, expression string, rules string")


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    A wrapper inferred from all pages of the host tells where articles lie;
    ``article`` and ``main`` elements are hints that rank its places.  All text
    of the article stays but for asides.  Null and empty pages, and pages without an
    article, have an empty text.  Pages without a URL share one
    wrapper; repeated rows are kept; null ids are carried; other columns are ignored.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    # Stored rules have a known size: while small they are broadcast, and no page is shuffled.
    folder = run_folder(pages.sparkSession, "page_rules")
    infer_wrappers(rows.select("host", "html")).select("host", "rules").write.parquet(folder)
    rules = pages.sparkSession.read.schema("host string, rules string").parquet(folder)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page, known_rules(rule)) for page, rule in zip(frame["html"], frame["rules"])]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.join(rules, "host").drop("host").mapInPandas(extract, f"page_id {id_type}, url string, text string")
