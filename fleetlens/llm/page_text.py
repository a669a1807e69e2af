"""Extract the main text of web pages with a style tree for each site.

Pages of one host are merged by their element paths. A branch whose content
and layout hardly differ from page to page, while the pages themselves do, is
part of the site's frame and not of the article. What is left of the site's
branches holds the article: its article or main elements, or else all of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir

#: Elements that never hold article text.
FRAME_TAGS = frozenset("nav footer aside form script style noscript template iframe svg button select textarea head title dialog menu object canvas".split())
#: Names in class, id or role that mark parts of a page's frame, alone or joined with each other and with names of containers.
FRAME_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer sidebar ad ads advert advertisement banner promo sponsored cookie cookies consent notice popup modal "
    "comment comments disqus respond share social related recommended newsletter subscribe login search pagination complementary contentinfo".split()
)
CONTAINER_NAMES = frozenset("area bar block box button buttons container form group inner item items link links list message overlay panel section slot unit widget wrap wrapper".split())
#: Ids of headings and sections are often made from heading texts; there, only these say something.
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Frame elements that stay so around an article, which is then a teaser or not shown; others are taken as its wrapper.
NEVER_WRAPPERS = FRAME_TAGS - {"form"}
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same group ends, and the elements that stop it from doing so.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Importance (0 to 1) under which a branch is part of the frame, and which its pages must reach.
LEAST_IMPORTANCE, VARIED = 0.2, 0.5

#: Up to so many frame branches (8 bytes each) are sent to all tasks; beyond, pages are shuffled by host.
BROADCAST_PATHS = 1_000_000


@lru_cache(maxsize=1 << 16)
def marks_frame(name: str) -> bool:
    """Whether a class, id or role names a part of the frame: `comments`, `cookie-banner` or `nav_list`, but not `has-sidebar`."""
    first, *rest = re.split(r"[-_]+", name.strip("-_").lower())
    return first in FRAME_NAMES and all(part in FRAME_NAMES or part in CONTAINER_NAMES for part in rest)


@lru_cache(maxsize=1 << 16)
def _below(path: int, tag: str, style: str) -> int:
    """A number for the path of an element with this tag and class below `path`."""
    return int.from_bytes(blake2b(f"{path}/{tag}.{style}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@dataclass(eq=False)
class Element:
    tag: str
    path: int = 0
    frame: bool = False
    parts: list[Element | str] = field(default_factory=list)


class _Tree(HTMLParser):
    """Builds the element tree of a page and closes what the page leaves open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], within: set[str]) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in within:
                return
            if self.open[depth].tag in tags:
                self.open_tags.subtract(e.tag for e in self.open[depth:])
                del self.open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        elif tag not in INLINE_TAGS:
            self._end({"p"}, {"table", "button", "object"})
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('role', '')}".split()
        ids = given.get("id", "").split()
        named = any(map(marks_frame, names)) or any(marks_frame(i) and (tag not in TITLED_TAGS or not COMMENT_NAMES.isdisjoint(re.split("[-_]+", i.lower()))) for i in ids)
        main = tag in MAIN_TAGS
        within = any(self.open_tags[t] for t in MAIN_TAGS)
        frame = tag in FRAME_TAGS or "hidden" in given or (not main and named) or (tag == "header" and not within)
        if main and not frame and not within:
            for wrapper in self.open:
                wrapper.frame = wrapper.frame and wrapper.tag in NEVER_WRAPPERS
        element = Element(tag, _below(self.open[-1].path, tag, given.get("class", "").strip()), frame)
        self.open[-1].parts.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _blocks(element: Element, dropped: frozenset[int] | set[int]) -> list[str]:
    """The text blocks of an element in page order, without frame parts and without paths in `dropped`."""
    blocks, text = [], []

    def flush() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            blocks.append(joined)

    # The elements around the current place; pages can be nested deeper than Python can call.
    around = [(iter(element.parts), False)]
    while around:
        parts, own_block = around[-1]
        for part in parts:
            if isinstance(part, str):
                text.append(part)
            elif not part.frame and part.path not in dropped:
                if part.tag == "br":
                    text.append(" ")
                own_block = part.tag not in INLINE_TAGS
                if own_block:
                    flush()
                around.append((iter(part.parts), own_block))
                break
        else:
            around.pop()
            if own_block:
                flush()
    flush()
    return blocks


def _elements(element: Element, whole: frozenset[str] = frozenset()) -> Iterator[Element]:
    """All elements below one in page order that are not frame; of the tags `whole`, not what they hold."""
    ahead = [p for p in reversed(element.parts) if isinstance(p, Element)]
    while ahead:
        part = ahead.pop()
        if not part.frame:
            yield part
            if part.tag not in whole:
                ahead += [p for p in reversed(part.parts) if isinstance(p, Element)]


def main_text(html: str | None, dropped: frozenset[int] | set[int] = frozenset()) -> str:
    """The article of a page, from the branches that are not `dropped`.

    These are its topmost article or main elements, with all that they hold,
    however often the site repeats it. A page without text in such elements is
    taken as a whole, without dropped branches.
    """
    root = _Tree(html or "").root
    mains = [part for part in _elements(root, MAIN_TAGS) if part.tag in MAIN_TAGS and part.path not in dropped]
    texts = [block for part in mains for block in _blocks(part, frozenset())]
    return "\n\n".join(texts or _blocks(root, dropped))


def _checksums(root: Element) -> dict[Element, int]:
    """A checksum of the text that each element holds, worked out from the innermost elements outwards."""
    found: dict[Element, int] = {}
    for element in [*reversed([*_elements(root)]), root]:
        total = 0
        for part in element.parts:
            if isinstance(part, str):
                if words := part.split():
                    total = crc32(" ".join(words).encode("utf-8", "replace"), total)
            elif part in found and found[part]:
                total = crc32(found[part].to_bytes(4, "little"), total)
        found[element] = total
    return found


def _branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page and path outside articles, articles included: checksums of the text and of the layout below the path."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            root = _Tree(html or "").root
            content = _checksums(root)
            below: dict[int, tuple[int, int]] = {0: (content[root], 0)}
            for element in _elements(root, MAIN_TAGS):
                if element.tag not in INLINE_TAGS:
                    text, layout = below.get(element.path, (0, 0))
                    tags = " ".join(part.tag for part in element.parts if isinstance(part, Element))
                    below[element.path] = crc32(content[element].to_bytes(4, "little"), text), crc32(tags.encode("utf-8", "replace"), layout)
            rows += [(host, path, text, layout) for path, (text, layout) in below.items()]
        yield pd.DataFrame(rows, columns=["host", "path", "content", "layout"])


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_host", F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit("")))


def site_frames(pages: DataFrame) -> DataFrame:
    """(host, dropped): the paths of each site that belong to its frame.

    The importance of a path is the entropy of its content or of its layout
    over the site's pages, whichever is larger, as a share of the most that so
    many pages can have. A path is dropped if it is low while whole pages of
    the site vary, and if at least half of the site's pages have it. So a site
    of two pages follows the same rule as a large one, and a site of one page
    has no frame that could be told from its article. Counts are combined
    before they are shuffled, so a large host is no burden to one task.
    """
    seen = _with_host(pages).select(F.col("_host").alias("host"), "html").mapInPandas(_branches, "host string, path long, content long, layout long")
    kinds = seen.select("host", "path", F.explode(F.create_map(F.lit("content"), "content", F.lit("layout"), "layout")).alias("kind", "value"))
    counts = kinds.groupBy("host", "path", "kind", "value").agg(F.count("*").cast("double").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    paths = counts.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), (entropy / F.log(F.greatest(F.sum("n"), F.lit(2.0)))).alias("importance"))
    # Kept, as both whole pages and their branches are looked up in it: every page is parsed once for it.
    paths = paths.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance")).checkpoint()
    varied = paths.where((F.col("path") == 0) & (F.col("importance") >= VARIED)).select("host", F.col("pages").alias("site_pages"))
    low = paths.where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("path") != 0) & (F.col("pages") > 1))
    return low.join(varied, "host").where(2 * F.col("pages") >= F.col("site_pages")).groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("dropped"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of each page, its blocks parted by an empty line.

    NULL and empty pages give an empty text; pages without a host form a site
    of their own. Repeated rows each give a row. An empty table gives no rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    frames = site_frames(pages).withColumnRenamed("host", "_frame_host").checkpoint()
    if (frames.agg(F.sum(F.size("dropped") + 4)).first()[0] or 0) <= BROADCAST_PATHS:
        frames = F.broadcast(frames)

    @F.pandas_udf("string")
    def text_of(html: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set(d) if d is not None else frozenset()) for h, d in zip(html, dropped)], dtype=object)

    sited = _with_host(pages.select("page_id", "url", "html"))
    joined = sited.join(frames, F.col("_host") == F.col("_frame_host"), "left")
    return joined.select("page_id", "url", text_of("html", "dropped").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of all stored pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
