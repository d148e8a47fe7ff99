"""Classify page regions as content or boilerplate using HTML markup.

Cross-page comparison detects repeated boilerplate, but ads, teasers and comments vary between pages
just as articles do, and a host may have only one page. Tags, class/id/role names and link density
cover those cases.
"""

import re
from typing import NamedTuple

from depthline.llm.dom import HEADING_TAGS, Node, Page

BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer header hidden masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAX_LINK_DENSITY = 0.5

_NAME_PART_PATTERN = re.compile(r"[a-z]+")


class Regions(NamedTuple):
    """Per-node region flags derived from the markup. `furniture` flags boilerplate."""

    furniture: list[bool]
    in_article: list[bool]
    in_main: list[bool]
    article_prose: list[bool]


def find_regions(tree: tuple[Node, ...]) -> Regions:
    """Classify the nodes of a DOM tree by region.

    Article prose is inside an article with no intervening element that has a class, id or role.
    A form or boilerplate-named element that wraps the article or headline is treated as a layout
    container rather than boilerplate.
    """
    wraps_article = _contains_tags(tree, {"article", "main"})
    wraps_headline = _contains_tags(tree, {"h1"})
    wraps_prose = _contains_tags(tree, {"p"})
    regions = Regions([False], [False], [False], [False])
    for index, (parent, tag, names) in enumerate(tree[1:], 1):
        markers = BOILERPLATE_NAMES.intersection(_NAME_PART_PATTERN.findall(names))
        markers |= {tag} & {"form", "header"}
        in_content = regions.in_article[parent] or regions.in_main[parent]
        if markers == {"header"}:
            is_layout = (
                regions.in_article[parent] or in_content and wraps_headline[index]
            )
        elif wraps_headline[0]:
            is_layout = wraps_headline[index] and wraps_prose[index]
        else:
            is_layout = wraps_article[index] and markers <= {"form", "sidebar"}
        is_boilerplate = tag in BOILERPLATE_TAGS or bool(markers) and not is_layout
        regions.furniture.append(regions.furniture[parent] or is_boilerplate)
        regions.in_article.append(regions.in_article[parent] or tag == "article")
        regions.in_main.append(
            regions.in_main[parent] or "main" in (tag, *names.split())
        )
        is_plain_prose = regions.article_prose[parent] and not names
        regions.article_prose.append(tag == "article" or is_plain_prose)
    return regions


def extract_content_blocks(
    page: Page, regions: Regions, constant: list[bool]
) -> list[str]:
    """Return the text blocks of nodes that are neither boilerplate nor `constant` across the host.

    The result is narrowed to the main region and then to articles, where those contain any such
    nodes. Outside an article, nodes with high link density are dropped as menus. Plain article
    prose is kept even if constant, which happens when a host publishes the same story many times.
    """
    n_chars = [0] * len(page.tree)
    for node, text in page.blocks:
        n_chars[node] += len(text)

    def is_content(node: int) -> bool:
        if regions.furniture[node] or regions.article_prose[node]:
            return not regions.furniture[node]
        is_menu = page.link_chars[node] > MAX_LINK_DENSITY * n_chars[node]
        allows_links = regions.in_article[node] or page.tree[node].tag in HEADING_TAGS
        return not constant[node] and (allows_links or not is_menu)

    nodes = {node for node, size in enumerate(n_chars) if size and is_content(node)}
    for region in (regions.in_main, regions.in_article):
        nodes = {node for node in nodes if region[node]} or nodes
    return [text for node, text in page.blocks if node in nodes]


def _contains_tags(tree: tuple[Node, ...], tags: set[str]) -> list[bool]:
    """Return, for each node, whether it or any descendant has one of `tags`."""
    has_tag = [node.tag in tags for node in tree]
    for index in range(len(tree) - 1, 0, -1):
        has_tag[tree[index].parent] |= has_tag[index]
    return has_tag
