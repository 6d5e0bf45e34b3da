"""Main-content extraction from web pages using per-host wrapper induction.

A single page does not reveal which text belongs to the site template, but a host's pages together
do: the wrapper's constant slots are boilerplate, and the article is the region whose variable slots
contain the most prose. Only page skeletons are shuffled to infer wrappers, and large hosts are
merged by tree aggregation across many tasks. Markup that labels menus, ads and similar boilerplate
is also trusted.

A wrapper grows with the number of layouts on its host. Large wrappers are split, and each page is
joined with only the pieces it can match.
"""

from dataclasses import dataclass
from itertools import chain
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.arrays import text_udf
from leadlake.llm.frames import temp_column_name, store
from leadlake.llm.markup import PROSE_TAGS, Element, Text, parse_page
from leadlake.llm.wrappers import (
    SLOT,
    TOKEN_PATTERN,
    Token,
    assemble_wrapper,
    dump,
    generalize_wrappers,
    kind_of,
    load,
    flatten_repeats,
    build_page_wrapper,
    iter_path_hashes,
    split,
)

# Approximate number of wrappers merged into one by a single task.
FAN_IN = 256
# Wrappers with more tokens than this are split into pieces before being joined to pages.
MAX_TOKENS = 1000
# Text counts as template text if this many distinct pages all have it in the same slot.
_MIN_TEMPLATE_PAGES = 3
_MAX_LINK_DENSITY = 2 / 3
# Multipliers applied to a block's text length during ranking if it contains these tags.
_CONTENT_TAG_BONUSES = {"main": 8, "article": 3, "h1": 3}
_CONTENT_TAGS = frozenset(_CONTENT_TAG_BONUSES)
_CONTAINER_TAGS = frozenset({"div", "section", "ul", "ol"})
# Boilerplate with these labels often uses <article> tags for its own items.
_ITEM_LIST_LABELS = frozenset(
    "comment comments disqus related replies reply sponsored".split()
)
# A form or "content" block that contains one of these landmarks is a page-level container.
_PAGE_CONTAINER_LABELS = frozenset({"form", "content"})
_LANDMARKS = frozenset("aside footer header menu nav navbar navigation sidebar".split())


def host_of(url: Column | str) -> Column:
    """Return the lowercase host of ``url``, or null if it has none."""
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, independent of page order and partitioning.

    Pages that differ only in explicitly marked boilerplate are deduplicated.
    """
    html_df = pages.select(host_of("url").alias("host"), "html").dropna(subset="host")
    hosts_df = store(
        html_df.groupBy("host").agg(F.ceil(F.count("*") / FAN_IN).alias("nodes")),
        "hosts",
    )
    max_nodes = hosts_df.agg(F.max("nodes")).first()[0] or 1

    def build_wrappers(html: pa.Array) -> pa.Array:
        return pa.array(
            [dump(_parse_wrapper_and_texts(page)[0]) for page in html.to_pylist()],
            pa.utf8(),
        )

    @F.arrow_udf("string")
    def merge_wrappers(groups: pa.Array) -> pa.Array:
        merged = (
            generalize_wrappers(list(map(load, group.as_py()))) for group in groups
        )
        return pa.array(list(map(dump, merged)), pa.utf8())

    wrappers_df = (
        html_df.select(
            "host", text_udf(build_wrappers, "string")("html").alias("wrapper")
        )
        .join(hosts_df, "host")
        .withColumn("node", F.pmod(F.xxhash64("wrapper"), "nodes"))
    )
    while True:
        distinct_wrappers = F.sort_array(F.collect_set("wrapper")).alias("wrapper")
        grouped_df = wrappers_df.groupBy("host", "node").agg(distinct_wrappers)
        wrappers_df = grouped_df.withColumn("wrapper", merge_wrappers("wrapper"))
        if max_nodes == 1:
            return store(wrappers_df.drop("node"), "wrappers")
        wrappers_df = wrappers_df.withColumn("node", F.floor(F.col("node") / FAN_IN))
        max_nodes = -(-max_nodes // FAN_IN)


def extract_articles(
    pages: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` to ``pages`` (``url``, ``html``), joining its blocks with spaces.

    ``wrappers_df`` may come from an earlier crawl; by default it is inferred from ``pages``. Each
    page is parsed in full. Pages with null or empty HTML, or no article, get empty text. Pages with
    no host or wrapper are processed in isolation. Duplicate rows are kept and get the same text.
    """
    wrappers_df = infer_wrappers(pages) if wrappers_df is None else wrappers_df
    host_keys = {"host": host_of("url")}
    is_large = F.regexp_count("wrapper", F.lit(TOKEN_PATTERN)) > MAX_TOKENS
    small_wrappers_df = wrappers_df.where(~is_large)
    large_wrappers_df = wrappers_df.where(is_large)
    if large_wrappers_df.isEmpty():
        return _with_text(pages, wrappers_df, host_keys)

    host_col = temp_column_name(pages)
    large_hosts_df = store(
        large_wrappers_df.select(F.col("host").alias(host_col)), "large-hosts"
    )
    small_host_pages_df, large_host_pages_df = (
        pages.join(large_hosts_df, host_of("url") == F.col(host_col), how)
        for how in ("left_anti", "left_semi")
    )
    page_keys = {**host_keys, "page": F.sha2("html", 256)}
    pruned_df = _prune_wrappers(large_host_pages_df, large_wrappers_df, page_keys)
    return _with_text(small_host_pages_df, small_wrappers_df, host_keys).union(
        _with_text(large_host_pages_df, pruned_df, page_keys)
    )


def _prune_wrappers(
    pages: DataFrame, wrappers_df: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Return each page's ``keys`` and its host's ``wrapper``, pruned to the pieces it can match."""

    @F.arrow_udf("array<struct<path bigint, piece string>>")
    def split_wrappers(serialized: pa.Array) -> pa.Array:
        pieces = [list(split(load(wrapper.as_py())).items()) for wrapper in serialized]
        return pa.array(
            pieces, pa.list_(pa.struct({"path": pa.int64(), "piece": pa.utf8()}))
        )

    def list_path_hashes(html: pa.Array) -> pa.Array:
        hashes = [
            sorted(set(iter_path_hashes(_parse_wrapper_and_texts(page)[0])))
            for page in html.to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def assemble_pieces(groups: pa.Array) -> pa.Array:
        return pa.array(
            [dump(assemble_wrapper(group.as_py())) for group in groups], pa.utf8()
        )

    pieces_df = store(
        wrappers_df.select("host", F.inline(split_wrappers("wrapper"))),
        "wrapper-pieces",
    )
    path = F.explode(text_udf(list_path_hashes, "array<bigint>")("html")).alias("path")
    page_paths_df = pages.select(*[expr.alias(key) for key, expr in keys.items()], path)
    distinct_pieces = F.collect_set("piece").alias("wrapper")
    matched_df = (
        page_paths_df.join(pieces_df, ["host", "path"])
        .groupBy(*keys)
        .agg(distinct_pieces)
    )
    return store(
        matched_df.withColumn("wrapper", assemble_pieces("wrapper")), "page-wrappers"
    )


def _with_text(
    pages: DataFrame, wrappers_df: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Left-join ``pages`` to their wrappers on ``keys`` and add the extracted ``text``."""
    site_col = temp_column_name(pages)
    sites_df = wrappers_df.select(F.struct(*keys, "wrapper").alias(site_col))
    joined_df = pages.join(
        sites_df, [expr == F.col(site_col)[key] for key, expr in keys.items()], "left"
    )

    def extract_texts(html: pa.Array, serialized: pa.Array) -> pa.Array:
        parsed = {
            wrapper: [load(wrapper)]
            for wrapper in serialized.drop_null().unique().to_pylist()
        }
        rows = zip(html.to_pylist(), serialized.to_pylist())
        return pa.array(
            [
                _extract_article_text(page, parsed.get(wrapper, []))
                for page, wrapper in rows
            ],
            pa.utf8(),
        )

    text = text_udf(extract_texts, "string")("html", F.col(site_col)["wrapper"])
    return joined_df.withColumn("text", text).drop(site_col)


def _parse_wrapper_and_texts(html: str) -> tuple[Token, list[str]]:
    """Parse a page into its wrapper and text nodes, excluding boilerplate text."""
    root, texts, suspects = parse_page(html), [], []
    total_size, _ = _strip_boilerplate(root, suspects)
    for element, size, content_tags in suspects:
        if not (2 * size > total_size and _wraps_article(element, content_tags, root)):
            element.children.clear()
    return build_page_wrapper(root, texts), texts


def _wraps_article(
    element: Element, content_tags: frozenset[str], root: Element
) -> bool:
    """Return whether an element labeled like boilerplate actually contains the article."""
    if content_tags - {"article"}:
        return True
    labels = element.label.split()
    if not _ITEM_LIST_LABELS.isdisjoint(labels) or _has_trusted_content_tag(root):
        return False
    return bool(content_tags) or (
        not _PAGE_CONTAINER_LABELS.isdisjoint(labels) and _contains_landmark(element)
    )


def _contains_landmark(element: Element) -> bool:
    return any(
        not _LANDMARKS.isdisjoint(child.label.split()) or _contains_landmark(child)
        for child in element.children
        if isinstance(child, Element)
    )


def _has_trusted_content_tag(block: Element | Text) -> bool:
    """Return whether ``block`` has a content tag outside any suspected boilerplate."""
    if isinstance(block, Text) or block.is_suspect:
        return False
    return block.tag in _CONTENT_TAGS or any(
        map(_has_trusted_content_tag, block.children)
    )


def _strip_boilerplate(
    element: Element, suspects: list[tuple]
) -> tuple[int, frozenset[str]]:
    """Strip known boilerplate in place and return the non-link text length and content tags.

    Suspected boilerplate elements are appended to ``suspects`` with their own length and tags.
    """
    if element.is_furniture:
        element.children.clear()
    elif element.tag in ("article", "main"):
        element.children = list(
            chain.from_iterable(map(_header_to_headline, element.children))
        )
    size = 0
    content_tags = _CONTENT_TAGS & {element.tag}
    for child in element.children:
        if isinstance(child, Text):
            size += len(child.value) - child.linked
        else:
            child_size, child_tags = _strip_boilerplate(child, suspects)
            size = size + child_size
            content_tags = content_tags | child_tags
    if element.is_suspect:
        suspects.append((element, size, content_tags))
    return size, content_tags


def _header_to_headline(block: Element | Text) -> list[Element | Text]:
    """Replace an article header with its ``h1`` children, leaving other blocks unchanged."""
    if isinstance(block, Text) or "header" not in block.label.split():
        return [block]
    return [
        child
        for child in block.children
        if isinstance(child, Element) and child.tag == "h1"
    ]


@dataclass(slots=True)
class _Region:
    """A token that has text on this page, with the site's average character counts per page."""

    token: Token
    tag: str
    children: list["_Region"]
    size: float
    linked: float
    # Non-link, non-template character counts: prose includes the headline, body excludes it.
    prose: float
    body: float
    marks: frozenset[str]

    @property
    def is_layout(self) -> bool:
        return self.tag != SLOT and self.tag not in PROSE_TAGS


def _extract_article_text(html: str, site_wrappers: list[Token]) -> str:
    page_wrapper, texts = _parse_wrapper_and_texts(html)
    if not texts:
        return ""
    root = _build_region(generalize_wrappers([*site_wrappers, page_wrapper]))
    indices = [
        index
        for region in _find_article_regions(root)
        for index in _get_body_text_indices(region)
    ]
    return " ".join(texts[index] for index in sorted(indices))


def _build_region(token: Token) -> _Region | None:
    if token.texts:
        size = token.size / token.pages
        link_size = token.linked / token.pages
        is_template = token.constant is not None and token.pages > _MIN_TEMPLATE_PAGES
        prose_size = 0 if is_template else size - link_size
        return _Region(
            token, SLOT, [], size, link_size, prose_size, prose_size, frozenset()
        )
    children = [
        region
        for child in flatten_repeats(token.children)
        if (region := _build_region(child))
    ]
    if not children:
        return None
    tag = token.label.partition(" ")[0]
    region = _Region(token, tag, children, 0, 0, 0, 0, frozenset())
    for child in children:
        region.size += child.size
        region.linked += child.linked
        region.prose += child.prose
        region.body += 0 if tag == "h1" else child.body
        region.marks |= child.marks
    if region.prose and tag in _CONTENT_TAGS:
        region.marks |= {tag}
    return region


def _find_article_regions(region: _Region) -> list[_Region]:
    """Descend into the child with the highest prose score until the article spans its siblings."""
    best = max(
        region.children,
        key=lambda child: child.body * prod(map(_CONTENT_TAG_BONUSES.get, child.marks)),
    )
    siblings = [child for child in region.children if child is not best and child.prose]
    if (
        region.tag == "article"
        or not best.is_layout
        or any(kind_of(sibling.token) == kind_of(best.token) for sibling in siblings)
        or (not best.marks and 2 * best.prose <= region.prose)
        or (not best.marks and not all(sibling.is_layout for sibling in siblings))
    ):
        return [region]
    headlines = (
        []
        if "h1" in best.marks
        else [sibling for sibling in siblings if "h1" in sibling.marks]
    )
    return headlines + _find_article_regions(best)


def _get_body_text_indices(region: _Region) -> list[int]:
    """Return the text indices in ``region``, skipping template-only and link-heavy containers."""
    if region.tag == SLOT:
        return list(region.token.texts)
    is_plain_container = region.tag in _CONTAINER_TAGS and not region.marks
    if is_plain_container and (
        not region.prose or region.linked > _MAX_LINK_DENSITY * region.size
    ):
        return []
    return [
        index for child in region.children for index in _get_body_text_indices(child)
    ]
