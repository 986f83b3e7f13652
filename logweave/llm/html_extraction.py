"""Main text of web pages, found through the template that pages of one host share.

A page is a sequence of tokens: its opening tags, told apart by where they
stand, and the texts between them.  Tokens that occur equally often in every
page of a host, and so have equal occurrence vectors, form an equivalence class.
A class that many pages hold, always in the same order and without crossing
another class, belongs to the host's template.  What lies between template
tokens are its slots.  Slots for menus, headers, footers, sidebars, notices,
adverts, forms and comments are recognised by their elements' names or, without
telling names, by consisting of links; the other slots hold the main text.

An ``article`` element (or ``main``, where there is none) settles where the main
text is; nothing in it is dropped for being repeated.  Elsewhere texts of the
template go, unless the page holds nothing else.  Hosts of fewer than three pages
have no template, so there each page's own tags have to do.

Blocks are lines of the result.  White space inside a block, ``br`` included,
becomes one space.  NULL, empty and text-free pages give an empty text; pages
without a host in their address count as one host.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.llm.storage import stored

# A template's classes are in at least this many pages, and in this share of the host's pages.
# The share bounds a template: it has at most ten times as many tokens as an average page.
MIN_PAGES = 3
MIN_SHARE = 0.1

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|noframes|template|xmp)\b[^>]*>.*?(?:</(?P=raw)[^>]*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>"""
    r"|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an element of these names that is still open in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())

ASIDE_TAGS = frozenset("nav header footer aside form button select dialog menu search svg canvas audio video object".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal overlay "
    "newsletter subscribe subscription signup login sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager header masthead "
    "topbar footer comment comments disqus replies respond related recommended share sharing social toolbar".split())
# Names like "has-sidebar" or "no-ads" describe a page, not an element's purpose.
DESCRIBES = frozenset("has have with without no not is".split())

MASK = (1 << 64) - 1


def hash64(data: str) -> int:
    return int.from_bytes(hashlib.blake2b(data.encode("utf-8", "replace"), digest_size=8).digest(), "little")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class Tag:
    """What an opening tag says about its element."""

    __slots__ = ("label", "aside", "heading", "level")

    def __init__(self, name: str, attributes: str):
        found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = [[p.lower() for p in NAME_PART.findall(n)] for n in f"{found.get('class', '')} {found.get('id', '')}".split()]
        said = {p for parts in names if parts and parts[0] not in DESCRIBES for p in parts} & ASIDE_NAMES
        role = found.get("role", "").lower()
        self.label = hash64(" ".join([name, *sorted(".".join(parts) for parts in names)]))
        self.level = 2 if name == "article" or role == "article" or found.get("itemprop") == "articleBody" else 1 if name == "main" or role == "main" else 0
        whole = name in ("html", "body") or (self.level and not said & {"comment", "comments", "related"})
        # An article has a header of its own, which holds its title.
        self.heading = not whole and (name == "header" or said == {"header"})
        self.aside = not whole and not self.heading and (name in ASIDE_TAGS or role in ASIDE_ROLES or "hidden" in found or bool(said))


class Page:
    """``tokens`` in page order and ``blocks`` (text, level, token, slots, chars in links).

    ``level`` is 2 in an article, 1 in a main element.  ``slots`` are the tokens
    of the open elements around a block outside both, from the innermost on.
    """

    def __init__(self, source: str, known: dict[str, Tag]):
        self.tokens: list[int] = []
        self.blocks: list[tuple[str, int, int, tuple[int, ...], int]] = []
        self.known = known
        # Open elements: name, path, aside, level, in a link.
        self.open: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]
        self.names: Counter = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        at = 0
        for tag in TAG.finditer(source):
            if tag.start() > at:
                self.text(source[at: tag.start()])
            at = tag.end()
            name = tag["name"]
            if name:
                name = name.lower()
                if name == "br":
                    self.text(" ")
                elif tag["end"]:
                    self.end(name)
                else:
                    self.start(name, tag["attributes"])
        self.text(source[at:])
        self.end_block()

    def text(self, piece: str) -> None:
        _, _, aside, _, link = self.open[-1]
        if not aside:
            self.pieces.append(piece)
            if link:
                self.linked += len(piece)

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join(html.unescape("".join(self.pieces)).split())
            if text:
                _, path, _, level, _ = self.open[-1]
                token, slots = 0, ()
                if not level:
                    token = (hash64(text) + path) & MASK
                    self.tokens.append(token)
                    slots = tuple(element[1] for element in reversed(self.open[1:]))
                self.blocks.append((text, level, token, slots, self.linked))
            self.pieces, self.linked = [], 0

    def leave(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.names[element[0]] -= 1
        del self.open[depth:]

    def find(self, names: set[str], barrier: frozenset[str]) -> int:
        """Depth of the innermost open element of ``names`` above any of ``barrier``, else 0."""
        if any(self.names[n] for n in names):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in names:
                    return depth
                if self.open[depth][0] in barrier:
                    break
        return 0

    def start(self, name: str, attributes: str) -> None:
        key = name + attributes
        tag = self.known.get(key)
        if tag is None:
            if len(self.known) > 20_000:
                self.known.clear()
            tag = self.known[key] = Tag(name, attributes)
        if name in BLOCKS:
            self.end_block()
            depth = self.find({"p"}, CONTAINERS)
            if depth:
                self.leave(depth)
        if name in ENDS:
            depth = self.find(ENDS[name], CONTAINERS)
            if depth:
                self.leave(depth)
        _, path, aside, level, link = self.open[-1]
        path = (path * 0x9E3779B97F4A7C15 + tag.label) & MASK
        self.tokens.append(path)
        if name in VOID:
            return
        # An article within an article is a reader's comment.
        aside = aside or tag.aside or (tag.heading and not level) or (tag.level == 2 and level == 2 and name == "article")
        self.open.append((name, path, aside, max(level, tag.level), link or name == "a"))
        self.names[name] += 1

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
        depth = self.find({name}, frozenset() if name in BLOCKS else BLOCKS)
        if depth:
            self.leave(depth)

    def slots(self, template: set[int]) -> Iterator[tuple[int, tuple]]:
        """Blocks outside articles, each with the innermost template element around it."""
        for block in self.blocks:
            if not block[1]:
                yield next((s for s in block[3] if s in template), 0), block

    def main_text(self, tags: set[int], texts: set[int], menus: set[int] | None) -> str:
        """Text of the slots that are no menus; without a template the page tells its own menus."""
        level = max((block[1] for block in self.blocks), default=0)
        if level:
            return "\n".join(block[0] for block in self.blocks if block[1] == level)
        slots = list(self.slots(tags if menus is not None else set(self.tokens)))
        if menus is None:
            chars, links = Counter(), Counter()
            for slot, block in slots:
                chars[slot] += len(block[0])
                links[slot] += block[4]
            menus = {slot for slot in chars if 2 * links[slot] > chars[slot]}
        filled = [block for slot, block in slots if slot not in menus]
        return "\n".join(block[0] for block in [b for b in filled if b[2] not in texts] or filled)


def in_order(positions: dict[int, list[int]], tokens: list[int]) -> tuple[int, list[list[int]]] | None:
    """The order in which a page repeats a class's tokens, and where; None if the order changes."""
    places = sorted((at, token) for token in tokens for at in positions[token])
    n = len(tokens)
    order = [token for _, token in places[:n]]
    if any(token != order[i % n] for i, (_, token) in enumerate(places)):
        return None
    at = [place for place, _ in places]
    return hash64(",".join(map(str, order))) >> 1, [at[i: i + n] for i in range(0, len(at), n)]


def nested(spans: list[list[int]], others: list[list[int]]) -> bool:
    """Whether each of ``spans`` lies between two neighbours among the positions ``others`` repeat."""
    places = [place for span in others for place in span]
    return all(bisect_left(places, span[0]) == bisect_left(places, span[-1]) for span in spans)


def token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: pages that hold it, and two sums that stand for its occurrence vector."""
    known: dict[str, Tag] = {}
    for batch in batches:
        sums: dict[tuple[str, int, bool], list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, source in zip(*(c.to_pylist() for c in batch.columns)):
            page, mark = Page(source or "", known), hash64(source or "")
            texts = {block[2] for block in page.blocks}
            for token, count in [*Counter(page.tokens).items(), (0, 1)]:
                value = ((mark ^ count) * 0xBF58476D1CE4E5B9) & MASK
                value ^= value >> 29
                entry = sums[host, token, token in texts and token != 0]
                entry[0] += 1
                entry[1] += value >> 33
                entry[2] += value & 0x7FFFFFFF
        rows = [(host, signed(token), is_text, *entry) for (host, token, is_text), entry in sums.items()]
        yield from batches_of(rows, TOKENS)


def class_checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and class: its order in each page and whether it is nested; per slot: chars and chars in links."""
    known: dict[str, Tag] = {}
    for batch in batches:
        checks: dict[tuple[str, int], list] = {}
        slots: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0])
        templates: dict[str, list] = {}
        hosts, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for i, (host, source) in enumerate(zip(hosts, sources)):
            if host not in templates:
                templates[host] = [(c["class"], [t & MASK for t in c["tokens"]]) for c in batch.column(2)[i].as_py()]
            page, positions = Page(source or "", known), defaultdict(list)
            for at, token in enumerate(page.tokens):
                positions[token].append(at)
            placed: list[list[list[int]]] = []
            for number, tokens in templates[host]:
                if tokens[0] not in positions:
                    continue
                found = in_order(positions, tokens)
                good = found is not None and all(nested(found[1], other) or nested(other, found[1]) for other in placed)
                if good:
                    placed.append(found[1])
                order = found[0] if found else -1
                entry = checks.setdefault((host, number), [order, order, True])
                entry[:] = min(entry[0], order), max(entry[1], order), entry[2] and good
            for slot, block in page.slots({t for _, tokens in templates[host] for t in tokens}):
                slots[host, slot][0] += len(block[0])
                slots[host, slot][1] += block[4]
        rows = [(host, number, *entry, None, None, None) for (host, number), entry in checks.items()]
        rows += [(host, None, None, None, None, signed(slot), *entry) for (host, slot), entry in slots.items()]
        yield from batches_of(rows, CHECKS)


def batches_of(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*rows)) or [()] * len(schema)
    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def schema_of(**types: str) -> pa.Schema:
    return pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}[kind]) for name, kind in types.items()])


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {({pa.string(): 'string', pa.int64(): 'bigint', pa.bool_(): 'boolean'})[f.type]}" for f in schema)


TOKENS = schema_of(host="string", token="bigint", is_text="boolean", n_pages="bigint", high="bigint", low="bigint")
CHECKS = schema_of(host="string", number="bigint", least="bigint", most="bigint", nested="boolean", slot="bigint", chars="bigint", linked="bigint")


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host of ``pages`` (host, html): its tags, texts and slots that hold menus."""
    found = pages.mapInArrow(token_counts, ddl(TOKENS)).groupBy("host", "token", "is_text").agg(
        *(F.sum(c).alias(c) for c in ("n_pages", "high", "low"))).where(F.col("n_pages") >= MIN_PAGES)
    found = stored(found, "template-tokens")
    sizes = found.where("token = 0 and not is_text").select("host", F.col("n_pages").alias("host_pages"))
    classes = found.where("token != 0").join(sizes, "host").where(F.col("n_pages") >= MIN_SHARE * F.col("host_pages")) \
        .groupBy("host", "n_pages", "high", "low").agg(
            F.sort_array(F.collect_list("token")).alias("tokens"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    # Texts that no tag goes with are repeated content, not layout.
    classes = classes.where(F.size("texts") < F.size("tokens")).withColumn("number", F.xxhash64("n_pages", "high", "low"))
    classes = stored(classes, "template-classes")
    by_host = stored(classes.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n_pages")).alias("rare"), (-F.size("tokens")).alias("small"), F.col("number").alias("class"), "tokens"))).alias("classes")), "template-hosts")
    checks = pages.join(by_host, "host").select("host", "html", "classes").mapInArrow(class_checks, ddl(CHECKS)).groupBy("host", "number", "slot").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.bool_and("nested").alias("nested"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    checks = stored(checks, "template-checks")
    valid = classes.join(checks.where("least = most and least >= 0 and nested").select("host", "number"), ["host", "number"])
    layout = valid.groupBy("host").agg(
        F.flatten(F.collect_list(F.array_except("tokens", "texts"))).alias("tags"), F.flatten(F.collect_list("texts")).alias("texts"))
    menus = checks.where("slot is not null and 2 * linked > chars").groupBy("host").agg(F.collect_list("slot").alias("menus"))
    return stored(layout.join(menus, "host", "left").withColumn("menus", F.coalesce("menus", F.array().cast("array<bigint>"))), "templates")


def main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last columns (host, html, tags, texts, menus) by the main text."""
    known: dict[str, Tag] = {}
    for batch in batches:
        layouts: dict[str, tuple] = {}
        kept = batch.num_columns - 5
        texts = []
        for i, (host, source) in enumerate(zip(batch.column(kept).to_pylist(), batch.column(kept + 1).to_pylist())):
            if host not in layouts:
                tags, fixed, menus = (batch.column(kept + k)[i].as_py() for k in (2, 3, 4))
                layouts[host] = ({t & MASK for t in tags or []}, {t & MASK for t in fixed or []}, None if menus is None else {t & MASK for t in menus})
            texts.append(Page(source or "", known).main_text(*layouts[host]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(texts, pa.string())], names=[*batch.schema.names[:kept], "text"])


def extract(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``row``, all columns of ``pages`` but ``source``, and the main ``text`` of each page."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), HOST, 1))
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != source))
    named = pages.select(row.alias("row"), host.alias("host"), F.col(f"`{source}`").alias("html"))
    layouts = templates(named.select("host", "html"))
    joined = named.join(layouts, "host", "left").select("row", "host", "html", "tags", "texts", "menus")
    return joined.mapInArrow(main_texts, StructType([named.schema["row"], StructField("text", StringType())]))
