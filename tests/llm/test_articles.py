"""Tests for wrapper induction and article extraction on synthetic sites with known articles."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlake.llm import articles
from leadlake.llm.articles import extract_articles, infer_wrappers
from leadlake.llm.markup import parse_page
from leadlake.llm.wrappers import (
    assemble_wrapper,
    dump,
    generalize_wrappers,
    load,
    build_page_wrapper,
    iter_path_hashes,
    split,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.tables import create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
TAG_SOUP = "<p> <div> </div> <td> <li> <h1> x y".split()
LEGAL_BOILERPLATE = prose(0, 400)
SITE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{article}"
    "<aside>{noise}</aside></article><section id=comments><article>{long}</article></section>"
    "</main><footer>{noise}</footer>",
    "classed": "<form><div class='layout has-sidebar'><div class=cookie-notice>{noise}</div>"
    "<div class=post>{article}<div class=adBox>{noise}</div></div>"
    "<div class=comment-list><p>{long}</div></div><input></form>",
    "obscure": "<div class=a>{menu}</div>{optional}<div class=b>{article}<div class=c>Tell a friend"
    "</div><ul>{menu}</ul></div><div class=d>{noise}</div><div class=e><p>{legal}<p>More</div>",
    "anonymous": "<div><ul>{menu}</ul></div>{optional}<div>{article}</div><div>{legal}</div>",
    "tabular": "<table><tr><td>{menu}<td>{article}<td>{noise}</table><p>{legal}",
}


def generate_page(site, seed):
    rng = random.Random(seed)
    block_templates = [
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ol><li>{}</ol>",
        "<pre>{}</pre>",
    ]
    blocks = [("<h1>{}</h1>", prose(seed, 4))]
    for _ in range(rng.randint(1, 7)):
        blocks.append(
            (rng.choice(block_templates), prose(rng.random(), rng.randint(5, 40)))
        )
    html = SITE_TEMPLATES[site].format(
        article="".join(template.format(text) for template, text in blocks),
        menu="".join(
            f"<li><a href=/{i}>{prose(seed + i, 2)}</a>" for i in range(seed % 4 + 2)
        ),
        optional="<div><p>Closed on Sunday</div>" * (seed % 2),
        noise=prose(-seed, 8),
        long=prose(seed + 1, 500),
        legal=LEGAL_BOILERPLATE,
    )
    return html, " ".join(text for _, text in blocks)


def infer_wrapper_expression(*pages):
    return str(
        generalize_wrappers(
            [build_page_wrapper(parse_page(page), []) for page in pages]
        )
    )


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    assert infer_wrapper_expression(
        "<h1>a</h1><td>x", "<h1>b</h1><div>new</div><td>x"
    ) == ("<body><h1>#text</>(<div>#fixed</>)?<td>#fixed</></>")
    assert (
        infer_wrapper_expression("<td>a<td>b", "<td>c<td>d<td>e")
        == "<body>(<td>#text</>)+</>"
    )
    repeated_block = "<div class=q>{0}</div><div class=r>{0}</div>"
    assert infer_wrapper_expression(
        repeated_block.format(1) * 2, repeated_block.format(2) * 3
    ) == ("<body>((<div q>#text</>)?(<div r>#text</>)?)+</>")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TAG_SOUP)), min_size=2))
def test_matching_assigns_each_text_node_exactly_once(pages):
    *other_pages, page = (parse_page("".join(tokens)) for tokens in pages)
    site_wrapper = load(
        dump(
            generalize_wrappers(
                [build_page_wrapper(other, []) for other in other_pages]
            )
        )
    )
    texts = []
    tokens = [generalize_wrappers([site_wrapper, build_page_wrapper(page, texts)])]
    for token in tokens:
        tokens += token.children
    assert sorted(index for token in tokens for index in token.texts) == list(
        range(len(texts))
    )


def test_extracts_articles_across_site_templates(spark, monkeypatch):
    monkeypatch.setattr(articles, "FAN_IN", 4)
    pages = {
        f"//{site}.example/{i}": generate_page(site, i)
        for site in SITE_TEMPLATES
        for i in range(30)
    }
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(0, url, html) for url, (html, _) in pages.items()]
    )
    wrappers_df = infer_wrappers(pages_df)
    actual = dict(
        extract_articles(pages_df, wrappers_df).select("url", "text").collect()
    )
    assert [url for url, (_, text) in pages.items() if actual[url] != text] == []
    assert to_multiset(infer_wrappers(pages_df.repartition(7))) == to_multiset(
        wrappers_df
    )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "bare &lt;p&gt; a < b": "bare <p> a < b",
        "<nav>only a menu</nav>": "",
        "<title>t</title><p>a<b>b</b>&amp;amp;&#x1F600;\n&nbsp;c<br>d<!-- <p>x -->": "ab&amp;😀 c d",
        "<P title='>'>a<SCRIPT>'</p>'</SCRIPT></p><p hidden>b</p>c<p>cut <a hre": "a c cut",
        "<article><header><h1>Title</h1>By me</header>Body<footer>Tags</footer>": "Title Body",
        "<div class=top><h1>A long title</h1></div><div class=text>Body</div>": "A long title Body",
        "<div>" * 3000 + "deep": "deep",
        "<article>"
        + "<p>again</p><h2>and</h2>" * 20_000: " ".join(["again and"] * 20_000),
    }
    rows = [(None, url, html) for html in expected for url in (None, "no host")]
    rows += [
        (1, f"//{i}.example", html) for i, html in enumerate(expected) for _ in range(5)
    ]
    actual = extract_articles(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    ).collect()
    assert to_multiset((row.html, row.text) for row in actual) == to_multiset(
        [*expected.items()] * 7
    )
    assert_conflicting_columns_preserved(actual)


def extract_texts(spark, pages):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(i, f"//{i}.example", html) for i, html in enumerate(pages)],
    )
    return dict(extract_articles(pages_df).select("html", "text").collect())


def test_markup_boundaries_match_browser_parsing(spark):
    expected = {
        "a &#"
        + "9" * 5000
        + "; &#"
        + "0" * 5000
        + "66; &#1114109;": "a \ufffd B \U0010fffd",
        "<article><script src=/x/>code</script>Body": "Body",
        "<article><script src='x'/><aside />Body": "Body",
        "<article><script>'</scripts>' code</script >Body": "Body",
        "<article>Body<div class=ad data-target=/x/>Buy</div>": "Body",
        "<article><!-- note --!>Body": "Body",
        "<div>" * 100
        + "<nav>Menu</nav><div class=ad>Buy</div>Body<footer>Legal</footer>": "Body",
    }
    assert extract_texts(spark, expected) == expected


def test_extracts_articles_from_containers_named_like_boilerplate(spark):
    article = "<article>The body</article>"
    sidebar = "<div class=sidebar>Also</div>"
    expected = {
        f"<div class=content-sidebar-wrap>{article}{sidebar}</div>": "The body",
        f"<article class='post comments-open'>The body</article>{sidebar}": "The body",
        "<article><table><tr class=header><th>Year<tr><td>1999</table>": "Year 1999",
        f"{article}<div class=sidebar><article>A much longer teaser</article></div>": "The body",
        "<div id=comments><article>Only a comment</article></div>": "",
        "<form><nav>Menu</nav><div><p>The body</div><footer>Legal</footer></form>": "The body",
        f"<div class=content-sidebar-wrap><div><p>The body</div>{sidebar}</div>": "The body",
        "<form><p>Please sign in<input></form>": "",
        "<div class=comment-content><p>Only a comment<footer>By me</footer></div>": "",
        f"{article}<form><header>Write to us</header><p>A much longer prompt</form>": "The body",
    }
    assert extract_texts(spark, expected) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(create_df(spark, PAGE_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("pages", [50, 3000])
def test_per_page_wrapper_size_is_bounded_for_diverse_pages(pages):
    class_names = (
        "".join(random.Random(i).choices("bcdfg", k=9)) for i in range(pages)
    )
    wrappers = [
        build_page_wrapper(parse_page(f"<div class={name}>x</div>"), [])
        for name in class_names
    ]
    fragments = split(load(dump(generalize_wrappers(wrappers))))
    for page_wrapper in wrappers:
        assembled = assemble_wrapper(
            fragments[path]
            for path in fragments.keys() & iter_path_hashes(page_wrapper)
        )
        assert len(dump(assembled)) < 60_000
        assert set(iter_path_hashes(page_wrapper)) <= set(iter_path_hashes(assembled))


def make_layout_name(number):
    return "".join("bcdfghjklm"[int(digit)] for digit in f"{number:04}")


def find_mismatched_articles(spark, pages):
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(0, url, html) for url, (html, _) in pages.items()]
    )
    actual = extract_articles(with_conflicting_columns(pages_df)).collect()
    assert sorted(row.url for row in actual) == sorted(pages)
    assert_conflicting_columns_preserved(actual)
    return [row.url for row in actual if row.text != pages[row.url][1]]


def test_retains_template_for_each_layout_of_a_host(spark):
    pages = {f"//plain.example/{i}": generate_page("obscure", i) for i in range(30)}
    for i in range(600):
        name = make_layout_name(i % 200)
        article = prose(i, 20)
        boilerplate = prose(1000 + i % 200, 60)
        html = f"<div class=s{name}><p>{article}</div><div class=t{name}><p>{boilerplate}</div>"
        pages[f"//varied.example/{i}"] = html, article
    pages["//varied.example/copy"] = pages["//varied.example/0"]
    pages["//varied.example/missing"] = None, ""
    assert len(find_mismatched_articles(spark, pages)) == 0


def test_removes_boilerplate_shared_across_unique_layouts(spark):
    pages = {}
    for i in range(600):
        article = prose(i, 20)
        boilerplate = prose(1000 + i % 150, 60)
        blocks = {
            f"s{make_layout_name(i)}": article,
            f"t{make_layout_name(i % 150)}": boilerplate,
        }
        html = "".join(
            f"<div class={name}><p>{text}</div>" for name, text in blocks.items()
        )
        pages[f"//varied.example/{i}"] = f"<div>{html}</div>", article
    assert len(find_mismatched_articles(spark, pages)) == 0
