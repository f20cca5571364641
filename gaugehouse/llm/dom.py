"""Parse HTML into a tree of block elements and align two such trees with simple tree matching.

Like a browser, the parser tolerates missing and unmatched end tags, unescaped angle brackets and
markup inside scripts. Inline elements get no nodes; their text belongs to the enclosing block.
All traversals are iterative, so nesting depth is unlimited.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate, takewhile
from operator import eq, itemgetter

# HTML tags grouped by their role in text extraction.
LAYOUT_TAGS = set(
    "div section article main aside nav header footer form table td th ul ol dl".split()
)
BLOCK_TAGS = LAYOUT_TAGS | set(
    """address blockquote caption center dd details dialog dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup legend li menu p pre summary tbody tfoot thead tr""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dd", "dt"), {"dd", "dt"}
)
# Words in class names, ids and roles that mark an element as boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Prefixes of class names that describe a state or a topic, such as has-sidebar or tag-cookies.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python refuses to parse integers with thousands of digits, and they are not valid code points.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{99,};?")
# Matches the label and size at the start of each outline node. Labels never need escaping.
_OUTLINE_NODE = re.compile(r'"([^"]*)",([0-9]+)')
# Longer paths are hashed so that slot names do not grow with nesting depth.
_MAX_PATH_LENGTH = 200


@dataclass(slots=True, eq=False)
class _Shape:
    """A subtree of an outline. Equal subtrees share one instance via ``_intern_shape``."""

    label: str
    size: int
    children: tuple["_Shape", ...]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    label: str
    parent: "_Element | None"
    furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    children: list = field(default_factory=list)
    cleared_for: tuple[str, ...] = ()
    shape: _Shape | None = None
    offset: int = 0
    node: int = 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's tree-matching label, boilerplate flag and main-content flag."""
    if not attributes:
        return tag, tag in BOILERPLATE_TAGS, tag == "main"
    attr_map = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attr_map.get(name, "") for name in ("id", "class", "role")).split()
    words = re.findall(
        "[a-z]+", " ".join(n for n in names if not n.startswith(_MODIFIER_PREFIXES))
    )
    is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).replace(" ", "")
    is_boilerplate = (
        is_hidden or tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        ".".join([tag, *words[:2]]),
        is_boilerplate,
        "main" in (tag, attr_map.get("role")),
    )


class _DomBuilder:
    """Builds the element tree and collects text blocks (the text between block boundaries)."""

    def __init__(self):
        self.open = [_Element("body", "body", None)]
        self.elements = self.open.copy()
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted_by: list[str] = []

    def text(self, raw: str) -> None:
        if raw and not self._muted_by:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw))
            )
            self._link_chars += len(self._pieces[-1].strip()) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self.open[-1], text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "body"):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if self._muted_by:
                self._muted_by += [tag] * (tag == self._muted_by[0])
            elif not attributes.endswith("/") and _classify_element(tag, attributes)[1]:
                self._muted_by = [tag]

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
            self._muted_by = []
        parent = self.open[-1]
        label, is_boilerplate, is_main = _classify_element(tag, attributes)
        is_boilerplate |= tag == "header" and not (parent.in_article or parent.in_main)
        region_flags = parent.in_main or is_main, parent.in_article or tag == "article"
        element = _Element(tag, label, parent, is_boilerplate, *region_flags)
        parent.children.append(element)
        self.elements.append(element)
        self.open.append(element)
        self._open_tags[tag] += 1
        if is_main or (tag == "h1" and element.in_article):
            self._clear_wrappers(element, "in_main" if is_main else "in_article")

    def _close(self) -> str:
        tag = self.open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    @staticmethod
    def _clear_wrappers(element: _Element, region: str) -> None:
        """Clear the boilerplate flag on wrappers of the main content or an article with an <h1>."""
        while (element := element.parent) and region not in element.cleared_for:
            element.cleared_for += (region,)
            if not getattr(element, region) and element.tag in ("div", "form"):
                element.furniture = False

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._muted_by, self._in_link = [], False
            while self._open_tags[tag]:
                if self._close() == tag:
                    break
        else:
            self._in_link &= tag != "a"
            if tag in self._muted_by[:1]:
                self._muted_by.pop()


def _intern_shape(label: str, children: Sequence[_Shape], cache: dict) -> _Shape:
    key = label, tuple(children)
    if key not in cache:
        cache[key] = _Shape(label, 1 + sum(child.size for child in children), key[1])
    return cache[key]


def _build_outline(elements: Sequence[_Element]) -> _Shape:
    """Build a page's outline, collapsing repeated paragraphs, list items and rows.

    Also set each element's ``offset`` to its preorder index relative to its parent.
    """
    cache = {}
    for element in reversed(elements):
        children, offsets, size = [], {}, 1
        for child in element.children:
            child.offset = (
                size
                if child.tag in LAYOUT_TAGS
                else offsets.setdefault(child.shape, size)
            )
            if child.offset == size:
                children.append(child.shape)
                size += child.shape.size
        element.shape = _intern_shape(element.label, children, cache)
    return elements[0].shape


def _outline_to_json(outline: _Shape) -> str:
    """Serialise the outline as nested [label, size, children] JSON arrays."""
    parts, stack = [], [outline]
    while stack:
        if shape := stack.pop():
            parts.append(f'["{shape.label}",{shape.size},[')
            stack += [None, *reversed(shape.children)]
        else:
            parts.append("]]")
    return "".join(parts).replace("][", "],[")


def parse_page(html: str) -> tuple[str, list[tuple[int, str, int, bool]]]:
    """Parse a page into its JSON outline and a list of (node, text, link_chars, marked) blocks.

    Boilerplate blocks are dropped. If the page has an article or main region containing text, only
    the blocks inside it are returned, and ``marked`` is true.
    """
    builder, position = _DomBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_block()

    outline = _build_outline(builder.elements)
    for element in builder.elements[1:]:
        element.node = element.parent.node + element.offset
        element.furniture |= element.parent.furniture
    blocks = [block for block in builder.blocks if not block[0].furniture]
    blocks = [block for block in blocks if block[0].in_main] or blocks
    blocks = [block for block in blocks if block[0].in_article] or blocks
    records = [
        (el.node, text, link_chars, el.in_main or el.in_article)
        for el, text, link_chars in blocks
    ]
    return _outline_to_json(outline), records


def _parse_outline_nodes(outline: str) -> list[tuple[str, int]]:
    return [(label, int(size)) for label, size in _OUTLINE_NODE.findall(outline)]


def _iter_preorder_nodes(outline: tuple) -> Iterator[tuple[str, int]]:
    stack = [outline]
    while stack:
        label, size, children = stack.pop()
        yield label, size
        stack += reversed(children)


def _build_shape_from_preorder(nodes: Iterable[tuple[str, int]], cache: dict) -> _Shape:
    """Build a shape from (label, size) pairs in preorder."""
    stack = []
    for label, size in reversed(list(nodes)):
        children = []
        while size > 1:
            children.append(stack.pop())
            size -= children[-1].size
        stack.append(_intern_shape(label, children, cache))
    return stack[0]


def _enumerate_children(shape: _Shape, node_id: int) -> list[tuple[_Shape, int]]:
    """Return (child, preorder index) pairs for the shape at preorder index ``node_id``."""
    child_ids = accumulate(
        (child.size for child in shape.children), initial=node_id + 1
    )
    return list(zip(shape.children, child_ids, strict=False))


def _common_prefix_length(left: Iterable[_Shape], right: Iterable[_Shape]) -> int:
    """Return the length of the common prefix of two shape sequences."""
    return sum(takewhile(bool, map(eq, left, right)))


def _trim_common_children(
    left: _Shape, right: _Shape
) -> tuple[int, Sequence[_Shape], Sequence[_Shape]]:
    """Return the common prefix length and both child lists minus their common prefix and suffix."""
    left_nodes = left.children
    right_nodes = right.children
    head = _common_prefix_length(left_nodes, right_nodes)
    tail = _common_prefix_length(
        reversed(left_nodes[head:]), reversed(right_nodes[head:])
    )
    return (
        head,
        left_nodes[head : len(left_nodes) - tail],
        right_nodes[head : len(right_nodes) - tail],
    )


def _align_children(
    left: _Shape, right: _Shape, alignments: dict
) -> tuple[int, list[tuple[int, int]]]:
    """Return the size of the maximum matching of two shapes and the matched child index pairs.

    ``alignments`` must already hold the results for their children. Each dynamic programming cell
    stores its match count, the index pair it adds and a backpointer to the previous cell.
    """
    head, left_nodes, right_nodes = _trim_common_children(left, right)
    dp = [(0, None, None)] * (len(right_nodes) + 1)
    for i, left_child in enumerate(left_nodes, head):
        row = dp[:1]
        for j, right_child in enumerate(right_nodes):
            score = (
                alignments[left_child, right_child][0]
                if left_child.label == right_child.label
                else 0
            )
            candidate = (dp[j][0] + score, (i, head + j), dp[j])
            row.append(max(dp[j + 1], row[j], candidate, key=itemgetter(0)))
        dp = row
    tail = len(left.children) - head - len(left_nodes)
    index_pairs = [(k, k) for k in range(-tail, head)]
    cell = dp[-1]
    while cell[1]:
        _, pair, cell = cell
        index_pairs.append(pair)
    return left.size - sum(child.size for child in left_nodes) + dp[-1][0], index_pairs


def _compute_alignments(left: _Shape, right: _Shape) -> dict:
    """Align every subtree pair needed to match the two shapes, computing each pair once."""
    required, stack = {(left, right)}, [(left, right)]
    while stack:
        left_nodes, right_nodes = map(set, _trim_common_children(*stack.pop())[1:])
        new_pairs = {
            (a, b) for a in left_nodes for b in right_nodes if a.label == b.label
        } - required
        required |= new_pairs
        stack += new_pairs
    alignments = {}
    for pair in sorted(required, key=lambda pair: pair[0].size):
        alignments[pair] = _align_children(*pair, alignments)
    return alignments


def _match_nodes(left: _Shape, right: _Shape) -> list[tuple[int, int]]:
    if left.label != right.label:
        return []
    alignments = _compute_alignments(left, right)
    pairs, stack = [], [(left, 0, right, 0)]
    while stack:
        left_shape, left_id, right_shape, right_id = stack.pop()
        if left_shape is right_shape:
            pairs += (
                (left_id + offset, right_id + offset)
                for offset in range(left_shape.size)
            )
        else:
            pairs.append((left_id, right_id))
            left_nodes, right_nodes = _enumerate_children(
                left_shape, left_id
            ), _enumerate_children(right_shape, right_id)
            stack += (
                (*left_nodes[i], *right_nodes[j])
                for i, j in alignments[left_shape, right_shape][1]
            )
    return pairs


def match_trees(left: tuple, right: tuple) -> list[tuple[int, int]]:
    """Return the node pairs of a maximum matching of two outlines, preserving ancestry and order.

    This is Yang's simple tree matching: roots match if their labels do, and their children are
    aligned by dynamic programming. Pairing identical leading and trailing children is always
    optimal, so the quadratic step only runs on the range where the two pages differ.
    """
    cache = {}
    shapes = (
        _build_shape_from_preorder(_iter_preorder_nodes(outline), cache)
        for outline in (left, right)
    )
    return sorted(_match_nodes(*shapes))


def slots_of(outline: str, model: str) -> list[str]:
    """Return a slot name for each outline node, stable across all pages aligned with ``model``.

    A node with no match in the model is named by its path from the nearest matched ancestor.
    Sibling layout elements that would share a path get a numeric suffix.
    """
    cache = {}
    tree, model_tree = (
        _build_shape_from_preorder(_parse_outline_nodes(text), cache)
        for text in (outline, model)
    )
    names = [""] * tree.size
    for node_id, model_node_id in _match_nodes(tree, model_tree):
        names[node_id] = str(model_node_id)
    stack = [("", [(tree, 0)])]
    while stack:
        parent_path, siblings = stack.pop()
        path_counts = {}
        for shape, node_id in siblings:
            if not names[node_id]:
                path = f"{parent_path}/{shape.label}"
                path_counts[path] = path_counts.get(path, 0) + 1
                if (
                    path_counts[path] > 1
                    and shape.label.partition(".")[0] in LAYOUT_TAGS
                ):
                    path += f"#{path_counts[path]}"
                if len(path) > _MAX_PATH_LENGTH:
                    path = blake2b(path.encode(), digest_size=16).hexdigest()
                names[node_id] = path
            if shape.children:
                stack.append((names[node_id], _enumerate_children(shape, node_id)))
    return names
