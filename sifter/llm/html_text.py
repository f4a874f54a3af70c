"""Main text of web pages by a site style tree.

Pages of one host are laid over each other: branches with the same path of tags and
classes are one branch of the site's style tree. A branch matters as far as its
presentation (the tags below it) and its content differ from page to page, measured by
entropy: what looks and reads alike everywhere is furniture. Each page then loses the
branches that matter little on its site. What the page itself declares is further
evidence: text beside an article matters less, the more of the page the article holds,
and small branches that are called a menu, notice or advert go.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from types import MappingProxyType
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, read_corpus

LEAST_IMPORTANCE = 0.3  # a branch below this is left out
LEAST_PAGES = 5         # a branch on fewer pages of its host can't be judged and stays
ARTICLE_WEIGHT = 1000   # the articles that a page declares count as so many more characters when wrappers are told from furniture

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg math select".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table select div article section main body aside blockquote".split())  # an implied end reaches no further
_FURNITURE_TAGS = frozenset("nav footer aside form button menu dialog head".split())
_FURNITURE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer
    masthead menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
_ARTICLE_TAGS = frozenset("article main".split())


class Block(NamedTuple):
    """A block of text; ``branches`` are the numbers of the branches above it, the outermost first.

    ``marks`` are the branches above it whose tag or names call them furniture, each with the word that does.
    The start of an article is a block without text.
    """

    text: str
    branches: tuple[int, ...]
    article: bool
    marks: frozenset[tuple[int, str]]


class _Element(NamedTuple):
    tag: str
    branch: int
    article: bool
    marks: frozenset[tuple[int, str]]


def _furniture_words(tag: str, names: list[str], in_article: bool) -> set[str]:
    """What in an element's tag and names calls it furniture."""
    if tag in _FURNITURE_TAGS or (tag == "header" and not in_article):
        return {tag}
    if tag in _ARTICLE_TAGS or tag == "body":
        return set()
    return {part for name in names for part in (name, *re.split(r"[-_]+", name)) if part in _FURNITURE_NAMES}


def read_blocks(page: str) -> tuple[list[Block], dict[int, list[str]]]:
    """The blocks of text of a page in order, and the tags that stand directly below each branch.

    Missing end tags are understood as browsers do for paragraphs, list items and table cells; text in
    scripts, styles and the like is no text.
    """
    root = _Element("", 0, False, frozenset())
    stack, blocks, below, buffer = [root], [], {}, []
    at = 0

    def add(text: str) -> None:
        blocks.append(Block(text, tuple(dict.fromkeys(e.branch for e in stack[1:])), stack[-1].article, stack[-1].marks))

    def flush() -> None:
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            add(text)

    while token := _TOKEN.search(page, at):
        buffer.append(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            buffer.append(" ")
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in _INLINE and stack[depth].tag not in _INLINE:
                    break  # a stray end tag
            continue
        if tag not in _INLINE:  # a block ends an open paragraph; some elements end their own kind
            ended = _CLOSES.get(tag, frozenset()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ended:
                    del stack[depth:]
                elif stack[depth].tag in _HOLDS:
                    break
        top = stack[-1]
        if tag not in _INLINE:
            below.setdefault(top.branch, []).append(tag)
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(page, at)
            close = page.find(">", end.end()) if end else -1
            at = close + 1 if close >= 0 else len(page)
            continue
        names = [name for found in _NAMES.finditer(token[3] or "") for name in (found[1] or found[2] or found[3] or "").lower().split()]
        branch = top.branch if tag in _INLINE and not names else crc32(f"{top.branch}/{tag}.{'.'.join(names)}".encode())
        words = _furniture_words(tag, names, top.article)
        stack.append(_Element(tag, branch, top.article or tag in _ARTICLE_TAGS, top.marks.union((branch, word) for word in words) if words else top.marks))
        if tag in _ARTICLE_TAGS:
            add("")
    buffer.append(page[at:])
    flush()
    return blocks, below


def site_style_tree(pages: DataFrame) -> DataFrame:
    """How much each branch of each host's style tree matters: ``host``, ``branch``, ``pages``, ``importance``.

    ``pages``: ``url``, ``html``. Importance is the mean of two entropies over the pages that have the branch,
    of its presentation and of its content, each as a share of the most that so many pages could show. A page
    counts once, however often it was captured and under however many addresses, even if its adverts changed:
    copies say nothing about a site.
    """

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("branch", pa.int64()), ("presentation", pa.int64()), ("content", pa.int64())]))
        for batch in batches:
            found, codes = [], []
            for page in batch.column("html").to_pylist():
                blocks, below = read_blocks(page)
                content: dict[int, int] = {}
                for block in blocks:
                    for branch in block.branches:
                        content[branch] = crc32(block.text.encode(), content.get(branch, 0))
                own = "\n".join(block.text for block in _without_furniture(blocks))
                codes.append(int.from_bytes(blake2b(own.encode(errors="replace"), digest_size=8).digest(), "big", signed=True))
                found.append([{"branch": branch, "presentation": crc32(" ".join(below.get(branch, [])).encode()), "content": text}
                              for branch, text in content.items()])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("url"), pa.array(codes, pa.int64()), pa.array(found, kind)],
                                             names=["host", "url", "code", "tree"])

    read = _read(pages).mapInArrow(
        trees, "host string, url string, code long, tree array<struct<branch: long, presentation: long, content: long>>")
    address = F.when(F.col("url").isNull(), F.col("code")).otherwise(F.xxhash64(F.regexp_replace("url", "#.*", "")))
    captures = read.groupBy("host", address.alias("address")).agg(F.min(F.struct("code", "tree")).alias("page"))
    distinct = captures.groupBy("host", "page.code").agg(F.min("page.tree").alias("tree"))
    rows = distinct.select("host", F.inline("tree"))
    aspects = rows.select("host", "branch", F.explode(F.array(*[F.struct(F.lit(i).alias("aspect"), F.col(c).alias("value")) for i, c in
                                                               enumerate(("presentation", "content"))])).alias("seen"))
    counts = aspects.groupBy("host", "branch", "seen").agg(F.count("*").alias("n"))
    entropy = (counts.groupBy("host", "branch", "seen.aspect").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("logs"))
               .withColumn("entropy", F.when(F.col("pages") > 1, 1 - F.col("logs") / (F.col("pages") * F.log("pages"))).otherwise(1.0)))
    return entropy.groupBy("host", "branch").agg(F.max("pages").alias("pages"), F.avg("entropy").alias("importance"))


def _read(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))


def _furniture(blocks: list[Block]) -> set[int]:
    """The branches of a page that are furniture by tag or name, and not a wrapper of what the page is about.

    A branch that holds most of the page, its articles above all, is no furniture, whatever its name. Nor are
    branches that share a word and hold most of the page together, as where a site builds its text from widgets.
    """
    starts = sum(not block.text for block in blocks)
    weights = [len(block.text) or ARTICLE_WEIGHT / starts for block in blocks]
    half = sum(weights) / 2
    held: Counter[tuple[int, str]] = Counter()
    for block, weight in zip(blocks, weights):
        for mark in block.marks:
            held[mark] += weight
    small = {mark for mark, weight in held.items() if weight <= half}
    shared: Counter[str] = Counter()
    for block, weight in zip(blocks, weights):
        for word in {word for _, word in block.marks & small}:
            shared[word] += weight
    return {branch for branch, word in small if shared[word] <= half}


def _without_furniture(blocks: list[Block]) -> list[Block]:
    furniture = _furniture(blocks)
    return [block for block in blocks if block.text and furniture.isdisjoint(block.branches)]


def main_text(page: str, importance: Mapping[int, float] = MappingProxyType({})) -> str:
    """The main text of a page: its blocks of text that matter, by the ``importance`` of their branches on the site.

    A branch without a known importance counts as important.
    """
    blocks = _without_furniture(read_blocks(page)[0])
    inside = sum(len(block.text) for block in blocks if block.article) / max(1, sum(len(block.text) for block in blocks))
    beside = 1 - inside / 2
    return "\n".join(block.text for block in blocks if
                     min(importance.get(branch, 1.0) for branch in (*block.branches, 0)) * (1 if block.article else beside) >= LEAST_IMPORTANCE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages``: ``page_id``, ``url``, ``html``; other columns are ignored. Blocks of text stand in page order,
    one per line, with white space folded and character references decoded. Null, empty and textless pages
    give an empty text; pages without a host share one site; repeated rows stay.
    """
    judged = site_style_tree(pages).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < 2 * LEAST_IMPORTANCE))  # others always stay
    sites = judged.groupBy("host").agg(F.collect_list(F.struct("branch", "importance")).alias("site"))  # few: a site's templates, not its pages

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
        for batch in batches:
            known: dict[str, dict[int, float]] = {}
            found = []
            for page, host, site in zip(batch.column("html").to_pylist(), batch.column("host").to_pylist(), batch.column("site")):
                if host not in known:
                    known[host] = {own["branch"]: own["importance"] for own in site.as_py() or ()}
                found.append(main_text(page, known[host]))
            yield as_batch({"page_id": batch.column("page_id"), "url": batch.column("url").cast(pa.string()), "text": found,
                            "n_chars": [len(text) for text in found]}, schema)

    return (_read(pages).join(sites, "host", "left").select("page_id", "url", "host", "html", "site")
            .mapInArrow(texts, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the corpus."""
    return extract_main_text(read_corpus(spark, root, "pages"))
