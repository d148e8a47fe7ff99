"""Parsing and alignment of block-level HTML DOM trees."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements that delimit a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section select summary svg table tbody td template tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS_PATTERN = re.compile(r"\d+")
# Longer decimal references are outside the Unicode range and can exceed Python's int parsing limit.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Node(NamedTuple):
    """A block element: its parent index, tag, and class, id and role values with digits removed."""

    parent: int
    tag: str
    names: str


class Page(NamedTuple):
    """A parsed page: its tree (parents first) and (node index, text) blocks in document order.

    Siblings with the same tag and names are merged into one node, so pages from a site share the
    same tree regardless of how many paragraphs or list items they contain.
    """

    tree: tuple[Node, ...]
    blocks: list[tuple[int, str]]
    link_chars: list[int]


def parse_page(source: str) -> Page:
    """Parse any text as HTML, ignoring unmatched end tags and closing elements with their parent."""
    node_to_index = {Node(-1, "body", ""): 0}
    stack = [("body", 0)]
    open_counts = dict.fromkeys(BLOCK_TAGS, 0)
    blocks = []
    link_chars = [0]
    text_buffer = []
    in_link = False

    for text, is_end_tag, tag, attributes in _iter_tags(source):
        if text:
            text_buffer.append(_decode_entities(text))
            link_chars[stack[-1][1]] += len(text_buffer[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            text_buffer.append(" ")
        elif tag in BLOCK_TAGS or tag == "body":
            if block := " ".join("".join(text_buffer).split()):
                blocks.append((stack[-1][1], block))
            text_buffer.clear()
            if is_end_tag and open_counts.get(tag):
                in_link = False
                target_count = open_counts[tag] - 1
                while open_counts[tag] > target_count:
                    open_counts[stack.pop()[0]] -= 1
            elif (
                not is_end_tag
                and tag != "body"
                and not (tag == "svg" and attributes.endswith("/"))
            ):
                while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    open_counts[stack.pop()[0]] -= 1
                node = Node(
                    stack[-1][1],
                    tag,
                    _extract_node_names(attributes) if attributes else "",
                )
                if node not in node_to_index:
                    node_to_index[node] = len(node_to_index)
                    link_chars.append(0)
                stack.append((tag, node_to_index[node]))
                open_counts[tag] += 1
    return Page(tuple(node_to_index), blocks, link_chars)


def align_trees(tree: tuple[Node, ...], model: tuple[Node, ...]) -> list[int]:
    """Return the index of the matching `model` node for each node in `tree`, or -1 if unmatched.

    Uses simple tree matching, which finds the maximum matching of equally labelled nodes that
    preserves parents and sibling order; see Yang, "Identifying Syntactic Differences Between Two
    Programs" (1991). Sibling labels are unique, so each node has at most one candidate, and
    matching children reduces to a maximum-weight increasing subsequence. The implementation is
    iterative, so it supports trees of any depth.
    """
    model_indices = {node: index for index, node in enumerate(model)}
    candidates, children = [0], [[] for _ in tree]
    for index, node in enumerate(tree[1:], 1):
        parent = candidates[node.parent]
        candidates.append(
            model_indices.get(node._replace(parent=parent), -1) if parent >= 0 else -1
        )
        if candidates[index] >= 0:
            children[node.parent].append(index)

    match_counts = [1] * len(tree)
    for index in reversed(range(len(tree))):
        children[index] = _max_weight_increasing_subsequence(
            children[index], candidates, match_counts
        )
        match_counts[index] += sum(match_counts[child] for child in children[index])

    alignment = [0] + [-1] * (len(tree) - 1)
    for index, matched_children in enumerate(children):
        for child in matched_children if alignment[index] >= 0 else ():
            alignment[child] = candidates[child]
    return alignment


def _max_weight_increasing_subsequence(
    nodes: list[int], keys: list[int], weights: list[int]
) -> list[int]:
    if all(keys[a] < keys[b] for a, b in zip(nodes, nodes[1:])):
        return nodes
    totals, predecessors = {}, {}
    for node in nodes:
        candidates = (other for other in totals if keys[other] < keys[node])
        predecessors[node] = max(candidates, key=totals.get, default=None)
        totals[node] = weights[node] + totals.get(predecessors[node], 0)
    subsequence = [max(totals, key=totals.get)]
    while predecessors[subsequence[-1]] is not None:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _iter_tags(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each markup token."""
    position = 0
    for match in _MARKUP_PATTERN.finditer(source):
        _, slash, tag, attributes = match.groups("")
        yield source[position : match.start()], bool(slash), tag.lower(), attributes
        position = match.end()
    yield source[position:], True, "body", ""


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _extract_node_names(attributes: str) -> str:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names += " hidden"
    return " ".join(sorted(set(_DIGITS_PATTERN.sub("", names).split())))
