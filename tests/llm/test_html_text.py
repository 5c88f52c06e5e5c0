"""Test HTML text extraction against hand-written examples, and verify that all visible words are preserved."""

import re
from random import Random

import pytest

from mailwake.llm.html_text import extract_text
from mailwake.llm.html_text.layout import render
from mailwake.llm.html_text.tree import parse
from mailwake.llm.queries import page_texts
from tests.builders import values
from tests.llm.corpus import table, add_conflicting_columns

HTML_CASES = {
    "blocks": (
        "<h1>T</h1><p>a\n  b<b> c</b>d<p>e<div>f</div><div>g<br><br>h</div>",
        "T\n\na b cd\n\ne\n\nf\ng\n\nh",
    ),
    "lists": (
        "<ol start=9><li>a<br>b<li>c<ul><li>d<li hidden>x<li>e</ul></ol>f",
        "9. a\n   b\n10. c\n    * d\n    * e\n\nf",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e<br>f</blockquote>",
        "a\n  b\nc\n  d\n\n  e\n  f",
    ),
    "preformatted": ("a<pre>\n x  y\n\n\tz</pre>b", "a\n\n x  y\n\n\tz\n\nb"),
    "references": (
        "a&nbsp;&nbsp;&lt;b&gt; &#x1F600;&#0065; 1 < 2 &amp c",
        "a  <b> 😀A 1 < 2 & c",
    ),
    "not text": (
        '<head><title>t</title><script>"</p>"</script><!-- <p>x --><body><a title="a>b">c</a>',
        "c",
    ),
    "hidden": (
        "<p hidden>x<p>a<i style='display: none'>x</i><span style=visibility:hidden>x<b style=visibility:visible>b</b>"
        "</span><template><p>x</template><details><summary>c</summary>x</details><dialog>x</dialog>",
        "ab\n\nc",
    ),
    "style sheet": (
        "<style>.x,#y{display:none} @media print{i{display:none}} b.x{display:inline} li{display:inline}</style>"
        "<u class='w x'>x</u><u id=y>x</u><i>a</i><b class=x>b</b><ul><li>c<li>d</ul>",
        "ab\n\nc d",
    ),
    "selectors": (
        "<style>body .nav .sub,p>b,.x.y,#z i.x{display:none} i.x.y{display:inline} a:hover,u+u{display:none}</style>"
        "<div class=nav><div><s class=sub>x</s>a</div></div><s class=sub>b</s><p><b>x</b><u><b>c</b></u>"
        "<u class=x>d</u><u class='y x'>x</u><i class='x y'>e</i><a id=z>f<i class='x y'>x</i></a>",
        "a\nb\n\ncdef",
    ),
    "wide cell": (
        f"<table><tr><td>{'a' * 90}<td>b<tr><td>c<td>d",
        f"{'a' * 90}\n{'':82}b\n{'c':82}d",
    ),
    "misnested": ("<b hidden><p>x</b></p>a</div></p>b<h2>c</h3>d", "a\n\nb\n\nc\n\nd"),
    "table": (
        "<table><caption>Sales<tr><th>item<th>count<tr><td>green tea<td align=right>7<tr><td>緑茶<td>1<br>2</table>",
        "Sales\nitem       count\ngreen tea      7\n緑茶       1\n           2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>a wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  a wide cell  z\n   b  c         y",
    ),
    "stray content": (
        "<table><tfoot><td>c</tfoot>a<tr><td>b</td><i>!</i></table>",
        "a!\nb\nc",
    ),
    "nested table": (
        "<table><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table></table>",
        "a  b   c\n   dd  e",
    ),
}


@pytest.mark.parametrize("source, expected", HTML_CASES.values(), ids=HTML_CASES)
def test_renders_expected_layout(source, expected):
    assert render(parse(source)) == expected


def test_malformed_html_preserves_all_words():
    random = Random(1)
    tags = "a b p li ul ol dd div pre h1 table caption thead tr td th br select option svg body".split()
    for length in [*range(200), *[3000] * 20]:
        fragments = [
            f"<{random.choice(['', '', '/'])}{random.choice(tags)}> w{i} "
            for i in range(length)
        ]
        assert sorted(
            map(int, re.findall(r"w(\d+)", render(parse("".join(fragments)))))
        ) == list(range(length))


@pytest.mark.parametrize("depth", [127, 200, 50_000])
@pytest.mark.parametrize("opening", ["<div>", "<font>", "<ul><li>", "<table><td>"])
def test_excludes_hidden_text_at_any_nesting_depth(opening, depth):
    text = render(
        parse(f"{opening}word " * depth + "<div hidden><p>unseen</p></div>end")
    )
    assert re.findall(r"\w+", text) == [*["word"] * depth, "end"]


def test_visible_words_match_brute_force_selector_matching_on_random_trees():
    random = Random(2)
    compound_selectors = ["div", "span", ".a", ".b", ".a.b", "span.a", "*"]

    def matches(selector: list[str], path: list[set[str]]) -> bool:
        *ancestor_selector, combinator, compound = selector
        if not path or not set(re.findall(r"\.?\w+", compound)) <= path[-1]:
            return False
        ends = [len(path) - 1] if combinator == ">" else range(len(path))
        return not ancestor_selector or any(
            matches(ancestor_selector, path[:end]) for end in ends
        )

    def generate_tree(
        rules: list[list[str]], path: list[set[str]]
    ) -> tuple[str, list[str]]:
        tag = random.choice(["div", "span"])
        classes = random.sample("ab", random.randrange(3))
        word, path = f"w{random.getrandbits(32)}", [
            *path,
            {tag, *(f".{name}" for name in classes)},
        ]
        children = [
            generate_tree(rules, path)
            for _ in range(random.randrange(1, 3) * (len(path) < 6))
        ]
        source = f"<{tag} class='{' '.join(classes)}'> {word} {''.join(child_html for child_html, _ in children)}</{tag}>"
        is_hidden = any(matches(rule, path) for rule in rules)
        return source, (
            []
            if is_hidden
            else [
                word,
                *(visible_word for _, words in children for visible_word in words),
            ]
        )

    for _ in range(300):
        rules = [
            list(
                map(
                    random.choice,
                    [
                        " ",
                        compound_selectors,
                        *[" >", compound_selectors] * num_combinators,
                    ],
                )
            )
            for num_combinators in (1, 2, 3)
        ]
        source, expected = generate_tree(rules, [])
        stylesheet = f"<style>{','.join(map(''.join, rules))} {{display: none}}</style>"
        assert render(parse(stylesheet + source)).split() == expected


def test_handles_edge_case_rows(spark):
    sources = [
        None,
        "",
        "<div>" * 50_000 + "deep",
        "<table><td>" * 5000 + "deep",
        "<p>line" * 100_000,
    ]
    sources += [
        "cut<a href='" + "<" * 500_000,
        "cut<!--" * 100_000,
        "&#" + "9" * 9000,
        "<title> a\nb </title>",
    ]
    pages_df = add_conflicting_columns(
        table(spark, "page_id long, html string", enumerate(sources)), "text", "title"
    )
    expected_texts = [
        "",
        "",
        "deep",
        "deep",
        "\n\n".join(["line"] * 100_000),
        "cut",
        "cut",
        "�",
        "",
    ]
    extracted_df = extract_text(pages_df.union(pages_df))
    assert values(extracted_df, "page_id", "text") == sorted(
        [*enumerate(expected_texts)] * 2
    )
    assert set(values(extracted_df, "title")) == {None, "a b"}
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_sample_pages_keep_content_and_strip_scripts_styles_and_tags(
    spark, sample_folder
):
    for title, text in values(page_texts(spark, sample_folder), "title", "text"):
        assert (
            title in " ".join(text.split())
            and "©" in text
            and not re.search(r"track\(|margin:|</", text)
        )
