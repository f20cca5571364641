"""Tests for HTML parsing, DOM tree matching and wrapper induction. All pages are synthetic."""

import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm.dom import match_trees, parse_page, slots_of
from gaugehouse.llm.extraction import extract_main_text
from gaugehouse.session import literal_frame
from tests.llm.support import generate_text, with_conflicting_columns

PLAIN_TAGS = "<p> </p> <div> </div> <li> <td> <b> </b> <br> <hr> </x>".split()


def extract_text_blocks(html: str) -> list[str]:
    return [text for _, text, *_ in parse_page(html)[1]]


def run_extraction(spark, rows: list) -> Counter:
    pages = with_conflicting_columns(
        literal_frame(spark, rows, "page_id long, url string, html string")
    )
    return Counter(map(tuple, extract_main_text(pages).collect()))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p><b>one<br>two<br><P>a &amp;amp;\n\t b &lt;i&gt; &#233;",
            ["one two", "a &amp; b <i> é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c -->1 < 2<style>p{}</style>',
            ["1 < 2"],
        ),
        ('<p title="a>b">un<i>broken</i></div></p>tail', ["unbroken", "tail"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<header>h</header><nav>n</nav>text<aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1></header><div class='x-ad'>ad</div>in",
            ["T", "in"],
        ),
        (
            "<article>a</article><section id=comments><article><h1>c</h1></article></section>",
            ["a"],
        ),
        (
            "<article>a</article><div id=comments><article><h2>c</h2></article></div>",
            ["a"],
        ),
        (
            "<form><div class='sidebar-layout'><main>m<button>b</button></main></div></form>",
            ["m"],
        ),
        (
            "<div class='has-sidebar shadow'>a<span hidden><span>h</span>h</span>b</div>",
            ["ab"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_text_blocks_from_page(html, blocks):
    assert extract_text_blocks(html) == blocks


@pytest.mark.parametrize("depth", [150, 30_000])
def test_semantic_markup_and_end_tags_apply_at_any_depth(depth):
    nested_divs = "<div>" * depth
    assert extract_text_blocks(
        f"{nested_divs}<nav><ul><li>menu</ul></nav><p>text<div id=comments><p>c"
    ) == ["text"]
    assert extract_text_blocks(
        f"{nested_divs}<p>out<main><p>out<article><p>in</article></main>"
    ) == ["in"]
    assert extract_text_blocks(f"<nav>{nested_divs}menu</nav><p>text") == ["text"]
    template, outline = (
        parse_page(html)[0]
        for html in (f"{nested_divs}<p>", f"{nested_divs}<ul>{nested_divs}</ul><p>")
    )
    slots = slots_of(outline, template)
    assert slots[-1] == str(depth + 1)
    assert len(set(slots)) == 2 * depth + 3


def test_layout_siblings_get_distinct_slots():
    outline, blocks = parse_page("<div>text</div>" * 40)
    for template in (outline, parse_page("<div></div>")[0]):
        slots = slots_of(outline, template)
        assert len({slots[node] for node, *_ in blocks}) == 40


def test_separates_menu_from_content_after_many_similar_siblings(spark):
    page_template = "<div></div>" * 12 + "<div><a href=/a>{}</a></div><div>{}</div>"
    rows = [
        (
            n,
            f"a://host/{n}",
            page_template.format(generate_text(9 + n, 3), generate_text(n, 30)),
        )
        for n in range(4)
    ]
    assert run_extraction(spark, rows) == Counter(
        (n, url, generate_text(n, 30)) for n, url, _ in rows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*PLAIN_TAGS, "word"])))
def test_preserves_text_for_any_sequence_of_plain_tags(fragments):
    html = "".join(fragments)
    outline, blocks = parse_page(html)
    assert "".join(extract_text_blocks(html)).replace(
        " ", ""
    ) == "word" * fragments.count("word")
    assert all(node < len(slots_of(outline, outline)) for node, *_ in blocks)


def test_tree_matching_skips_inserted_siblings():
    template, _ = parse_page("<div><ul><li></ul></div><div><h1></h1><p></div>")
    outline, _ = parse_page(
        "<div></div><div><ul><li></ul></div><div><h1></h1><h2></h2><p><p></div>"
    )
    pairs = match_trees(json.loads(outline), json.loads(template))
    assert pairs == [(0, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (8, 6)]
    assert slots_of(outline, template)[7] == "4/h2"


def tree(label: str, children: list) -> tuple:
    return label, 1 + sum(child[1] for child in children), tuple(children)


def brute_force_max_matching(left: tuple, right: tuple) -> int:
    """Return the maximum matching size of two sibling sequences by exhaustive search."""
    if not (left and right):
        return 0
    head_score = (
        1 + brute_force_max_matching(left[0][2], right[0][2])
        if left[0][0] == right[0][0]
        else 0
    )
    skip_scores = brute_force_max_matching(left[1:], right), brute_force_max_matching(
        left, right[1:]
    )
    return max(head_score + brute_force_max_matching(left[1:], right[1:]), *skip_scores)


def get_tree_labels(outline: tuple) -> list[str]:
    return [
        outline[0],
        *(label for child in outline[2] for label in get_tree_labels(child)),
    ]


LABELS = st.sampled_from("ab")
TREES = st.recursive(
    st.builds(tree, LABELS, st.just([])),
    lambda subtrees: st.builds(tree, LABELS, st.lists(subtrees, max_size=4)),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TREES, max_size=5), st.lists(TREES, max_size=5))
def test_tree_matching_equals_brute_force(left_children, right_children):
    left = tree("body", left_children)
    right = tree("body", right_children)
    left_nodes, right_nodes = map(list, zip(*match_trees(left, right), strict=True))
    assert len(left_nodes) == brute_force_max_matching((left,), (right,))
    assert left_nodes == sorted(set(left_nodes)) and right_nodes == sorted(
        set(right_nodes)
    )
    assert [get_tree_labels(left)[i] for i in left_nodes] == [
        get_tree_labels(right)[i] for i in right_nodes
    ]


def test_fully_matches_wide_trees_with_one_insertion():
    sections = [tree(f"div.part{i}", []) for i in range(50_000)]
    sections_with_table = [*sections[:20_000], tree("table", []), *sections[20_000:]]
    pairs = match_trees(tree("body", sections_with_table), tree("body", sections))
    assert pairs == [(node + (node > 20_000), node) for node in range(50_001)]


@pytest.mark.parametrize("large", [False, True])
def test_wrapper_removes_boilerplate_without_semantic_markup(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    rows, expected = [], Counter()
    for page_id in range(9):
        article = [
            generate_text(page_id, 4),
            generate_text(20 + page_id, 30),
            *["A line that recurs."] * (page_id < 3),
        ]
        html = (
            f"{'<div></div>' * (page_id % 3 == 0)}<div><h2>The Daily Example</h2></div>"
            f"<div><ul><li><a href=/a>{generate_text(40 + page_id, 3)}</a></ul></div>"
            f"<div><h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}<p>Tell your friends!</div>"
        )
        url = f"https://{'News' if page_id % 2 else 'news'}.test/{page_id}"
        rows.append((page_id, url, html))
        expected[page_id, url, "\n\n".join(article)] += 1
    rows.append((9, "https://other.test/", "<div><h2>The Daily Example</h2></div>"))
    expected[9, "https://other.test/", "The Daily Example"] += 1
    assert run_extraction(spark, rows) == expected


def test_preserves_text_of_edge_case_and_duplicate_rows(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(10_000)]
    text_by_html = {
        None: "",
        "": "",
        "<p>same": "same",
        "<p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [
        (1, url, html)
        for html in text_by_html
        for url in (None, "no host", f"a://{len(html or '')}/")
    ]
    rows += [(None, f"a://copies/{n % 4}", "<p>same") for n in range(8)]
    assert run_extraction(spark, rows) == Counter(
        (*row[:2], text_by_html[row[2]]) for row in rows
    )
