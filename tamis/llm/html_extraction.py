"""Extract the main text of web pages using composite text density (Sun, Song and Liao).

Main content has many characters per tag and little link text. Each node gets a density score and a
density sum over its children. The node with the highest sum is treated as content, and the lowest
density on its path to the body is the threshold for finding more content elsewhere on the page.

Density alone cannot distinguish an article from a long comment or notice, so blocks whose markup
identifies them as boilerplate are removed first, along with teasers and comments that follow a
longer article. Each selected node is expanded to its enclosing article.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tamis.llm.corpus import map_chunks, sanitize_text
from tamis.llm.dom import HEADING_TAGS, Node, parse
from tamis.llm.words import as_strings

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share side sidebar social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# A header is boilerplate unless it is inside a block marked as an article.
_HEADER_WORDS = frozenset("head header".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Modifier classes that describe a block's features or topic, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMING_ATTRIBUTES = ("class", "id", "role")

_PROSE_TAGS = HEADING_TAGS | {"p"}
_PROSE_CONTENT_TAGS = _PROSE_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol pre ul".split()
)

# Minimum link count and link text ratio for a block to be classified as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.7

# Generic elements that carry no semantic information about their text.
_PLAIN_TAGS = "div p table tbody td tr".split()


class Density(NamedTuple):
    """A node's subtree counts, its density, and the sum of its children's densities."""

    chars: int
    link_chars: int
    tags: int
    links: int
    density: float
    density_sum: float


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, adjusted for links.

    ``page_link_ratio`` is the fraction of the page's text that is inside links.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(max(link_penalty, 1) + math.e))
    )


def measure_densities(nodes: list[Node]) -> dict[Node, Density]:
    """Compute density statistics for all nodes of a page. ``nodes`` must be in document order."""
    page_chars = sum(len(node.text) for node in nodes)
    page_link_ratio = sum(node.link_chars for node in nodes) / max(page_chars, 1)
    stats: dict[Node, Density] = {}
    for node in reversed(nodes):
        chars = len(node.text)
        link_chars = node.link_chars
        tags = node.links
        links = node.links
        density_sum = 0.0
        for child in node.children:
            child_stats = stats[child]
            chars += child_stats.chars
            link_chars += child_stats.link_chars
            tags += child_stats.tags + bool(child.tag)
            links += child_stats.links
            density_sum += child_stats.density
        density = composite_density(chars, link_chars, tags, links, page_link_ratio)
        stats[node] = Density(chars, link_chars, tags, links, density, density_sum)
    return stats


def _get_name_words(node: Node) -> set[str]:
    """Return the node's tag and the words in its class, id and role.

    Heading attributes are ignored because they only repeat the heading text.
    """
    words = {node.tag}
    if node.attributes and node.tag not in HEADING_TAGS:
        names = " ".join(node.attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
        words.update(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names)),
            )
        )
    return words


def _find_page_wrappers(nodes: list[Node]) -> set[Node]:
    """Return the nodes that contain all of the page's text."""
    text_nodes = [node for node in nodes if node.text]
    return (
        set(text_nodes[0].path()).intersection(text_nodes[-1].path())
        if text_nodes
        else set()
    )


def _remove_boilerplate(body: Node) -> list[Node]:
    """Prune boilerplate in place and return the remaining nodes in document order.

    Wrappers of the main element or of a titled article are kept even if marked as boilerplate.
    So is a form or div that wraps the whole page, provided it contains a title or other boilerplate.
    """
    nodes = body.walk()
    blocks, article_nodes, boilerplate = (
        [node for node in nodes if node.tag],
        set(),
        set(),
    )
    for node in blocks:
        words = _get_name_words(node)
        if node.parent in article_nodes or node.tag == "main" or words & _ARTICLE_WORDS:
            article_nodes.add(node)
        elif words & _HEADER_WORDS:
            boilerplate.add(node)
        if node.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
            boilerplate.add(node)
    page_wrappers = _find_page_wrappers(nodes)
    protected = set()
    if boilerplate - page_wrappers or any(node.tag == "h1" for node in blocks):
        boilerplate -= {node for node in page_wrappers if node.tag in ("div", "form")}
    for node in reversed(blocks):
        if (
            node in protected
            or node.tag == "main"
            or (node.tag == "h1" and node in article_nodes)
        ):
            protected.update((node, node.parent))
        node.children = [
            x for x in node.children if x in protected or x not in boilerplate
        ]
    return body.walk()


def _is_unnamed(node: Node, *tags: str) -> bool:
    return node.tag in tags and not any(map(node.attributes.get, _NAMING_ATTRIBUTES))


def _is_comment_thread(node: Node) -> bool:
    """Check for an unnamed div made up of multiple unnamed divs that contain only paragraphs."""
    posts = node.children
    is_unnamed_group = len(posts) > 1 and all(
        _is_unnamed(x, "div") for x in (node, *posts)
    )
    return is_unnamed_group and all(
        child.tag == "p" for post in posts for child in post.children
    )


def _is_trailing_boilerplate(
    node: Node, article: Node, stats: dict[Node, Density]
) -> bool:
    """Check if an untitled block after a titled one is a shorter article or a few short comments."""
    if article.tag == "article":
        return node.tag == "article" and stats[node].chars < stats[article].chars
    is_short_thread = (
        article.tag == "div"
        and len(node.children) < len(article.children)
        and _is_comment_thread(node)
    )
    return is_short_thread and all(
        stats[post].chars < stats[article].chars for post in node.children
    )


def _find_trailing_boilerplate(
    nodes: list[Node], stats: dict[Node, Density]
) -> set[Node]:
    """Return the teasers and comment threads that follow a titled article as its siblings."""
    containers = _map_content_containers(nodes)
    boilerplate = set()
    titled = {containers[node] for node in nodes if node.tag == "h1"}
    for parent in {node.parent for node in titled if node.parent}:
        article = None
        for node in parent.children:
            if node in titled:
                article = node
            elif article and _is_trailing_boilerplate(node, article, stats):
                boilerplate.add(node)
    return boilerplate


def _find_dense_nodes(nodes: list[Node], stats: dict[Node, Density]) -> list[Node]:
    """Return the node with the highest density sum in each subtree, starting with the whole page.

    Subtrees whose root is below the density threshold are not searched further.
    """
    best: dict[Node, Node] = {}
    for node in reversed(nodes):
        best[node] = node
        for child in node.children:
            if stats[best[child]].density_sum > stats[best[node]].density_sum:
                best[node] = best[child]
    top_node = best[nodes[0]]
    threshold = min(stats[node].density for node in top_node.path())
    dense_nodes, stack = [], [nodes[0]]
    while stack:
        node = stack.pop()
        if stats[node].density >= threshold:
            dense_nodes.append(best[node])
            stack += node.children
    return dense_nodes


def _has_prose(node: Node) -> bool:
    return any(child.tag in _PROSE_TAGS for child in node.children)


def _map_content_containers(nodes: list[Node]) -> dict[Node, Node]:
    """Map each node to its outermost article, or else the outermost prose block it belongs to."""
    containers = {nodes[0]: nodes[0]}
    for node in nodes:
        in_article = containers[node].tag == "article"
        is_prose_block = node.parent and _has_prose(node)
        for child in node.children:
            is_continuation = child.tag != "article" and (
                is_prose_block or child.tag in _PROSE_CONTENT_TAGS
            )
            containers[child] = (
                containers[node] if in_article or is_continuation else child
            )
    return containers


def _get_outermost_wrapper(node: Node) -> Node:
    """Return the outermost wrapper that contains only this node, or the node itself if none does."""
    while node.parent and len(node.parent.children) == 1:
        node = node.parent
    return node


def _find_fine_print(
    blocks: list[Node], main_block: Node, stats: dict[Node, Density]
) -> set[Node]:
    """The lone lines in unnamed blocks that are less dense than the lead, and not set like it."""
    line_tags = {node.parent.tag for node in main_block.walk() if node.text}
    main_parent = _get_outermost_wrapper(main_block).parent
    fine_print = set()
    for block in blocks:
        outer_wrapper = _get_outermost_wrapper(block)
        *wrappers, line = outer_wrapper.walk()
        is_plain_line = all(
            len(x.children) == 1 and _is_unnamed(x, *_PLAIN_TAGS) for x in wrappers
        )
        if wrappers and is_plain_line:
            tag = line.parent.tag
            is_continuation = tag in line_tags and (
                tag == "p" or outer_wrapper.parent is main_parent
            )
            if not is_continuation and stats[block].density < stats[main_block].density:
                fine_print.add(block)
    return fine_print


def _select_content_nodes(nodes: list[Node], stats: dict[Node, Density]) -> set[Node]:
    """Select the block with the highest density sum and all other dense blocks except fine print."""
    containers = _map_content_containers(nodes)
    main_block, *other_blocks = (
        containers[node] for node in _find_dense_nodes(nodes, stats)
    )
    dense = {main_block, *other_blocks}
    outermost = []
    stack = [nodes[0]]
    while stack:
        node = stack.pop()
        if node in dense:
            outermost.append(node)
        else:
            stack += node.children
    return dense.difference(
        *(block.walk() for block in _find_fine_print(outermost, main_block, stats))
    )


def _is_menu(node: Node, node_stats: Density) -> bool:
    is_link_heavy = (
        node_stats.links >= _MENU_LINKS
        and node_stats.link_chars >= _MENU_SHARE * node_stats.chars
    )
    return is_link_heavy and node.tag not in ("", "article")


def extract_page_text(html: str) -> str:
    """Extract a page's main content in document order, one block per line."""
    nodes = _remove_boilerplate(parse(html))
    stats = measure_densities(nodes)
    if trailing_boilerplate := _find_trailing_boilerplate(nodes, stats):
        for node in nodes:
            node.children = [
                child for child in node.children if child not in trailing_boilerplate
            ]
        nodes = nodes[0].walk()
        stats = measure_densities(nodes)
    content = _select_content_nodes(nodes, stats)
    selected = set()
    for node in nodes:
        if (node in content or node.parent in selected) and not _is_menu(
            node, stats[node]
        ):
            selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines; ``<br>`` ends a block. Pages that are null, empty or have no
    content yield an empty string. Density ties go to the outer node, then the earlier one. Rows are
    processed independently with no shuffle, so duplicate rows and null ids pass through.
    """
    sanitized_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )

    def extract(chunk: pa.RecordBatch) -> dict[str, object]:
        texts = [extract_page_text(html) for html in as_strings(chunk["html"])]
        return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    extracted = map_chunks(
        sanitized_pages, extract, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
