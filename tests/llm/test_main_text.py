"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import random
from collections import Counter, defaultdict
from math import log
from statistics import mean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changescope.llm.main_text import (
    PruningSettings,
    extract_main_text,
    compute_keep_mask,
    style_tree,
)
from changescope.llm.outline import UNMARKED, outline
from tests.llm.corpus import collect_column, prose

ENTROPY_ONLY = PruningSettings(article=1, unmarked=1, beside_article=1, furniture=1)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <table> <b> </b> <a href=x> <svg> <nav> <h1> </h2> <!-- <![ < & x &#0;"


def extract(
    spark,
    pages: list[tuple[str | None, str | None]],
    pruning: PruningSettings = PruningSettings(),
) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return collect_column(
        extract_main_text(df.selectExpr("*", "1 AS text", "2 AS layout"), pruning),
        "text",
        "page_id",
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt;<br>d</p>", ["a bc &A<p> d"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- b -->c<p hidden>d<p>e",
            ["ac", "e"],
        ),
        ("<p><b>a<br><p>b</b> c</p>d<hr>e", ["a", "b c", "d", "e"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><th>f</table>",
            list("abcdef"),
        ),
        (
            '<p>a <span class="ad">buy</span>b<pre><code><span class="comment"># c</span>',
            ["a b", "# c"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["spacing", "unrendered", "unclosed", "lists", "inline", "deep"],
)
def test_outline_extracts_text_blocks(html, texts):
    assert outline(html)["texts"] == texts


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS.split()) | st.text(max_size=3), max_size=25
    ).map("".join)
)
def test_malformed_html_yields_valid_tree_and_trimmed_blocks(html):
    page = outline(html)
    assert all(
        branch["parent"] < index for index, branch in enumerate(page["branches"])
    )
    assert all(
        text and text == text.strip() and "\n" not in text for text in page["texts"]
    )


def test_entropy_only_pruning_removes_per_site_boilerplate(spark, as_if_large):
    rng = random.Random(0)
    slogans = [prose(rng, 60) for _ in range(2)]
    pages = []
    expected = []
    for i in range(40):
        article = [prose(rng, 12) for _ in range(rng.randint(1, 4))] + [
            "A sentence that every author likes."
        ]
        parts = [
            slogans[i % 4 // 2],
            "".join(f"<p>{paragraph}" for paragraph in article),
        ]
        first, second = parts if i % 2 else reversed(parts)
        html = f'<div><div>{first}</div><div>{second}</div></div><p class="x{i}">Visit {i} of the year'
        pages.append((f"https://site{i % 2}.example/{i}", html))
        expected.append("\n".join(article))
    assert extract(spark, pages, ENTROPY_ONLY) == expected


def test_removes_varying_boilerplate_by_markup_and_unmarked_boilerplate_by_entropy(
    spark,
):
    rng, pages, expected = random.Random(1), [], []
    for i in range(13):
        title, body, item, cell, *noise = (prose(rng, 8) for _ in range(10))
        promo = '<div class="k9">Follow us everywhere</div>' if i else ""
        html = f"""<body class="has-sidebar"><form id="all"><header><h1>{noise[0]}</h1></header>
            <div role="dialog">{noise[1]}</div><main><article><header><h1>{title}</h1></header><p>{body}</p>{promo}
            <div class="adSlot">{noise[2]}</div><ul><li><a href="/">{item}</a></ul><table><tr><td>{cell}</table>
            </article><div class="q">{noise[3]}</div><section id="comments"><article class="comment">{noise[4] * 30}
            </article></section></main><aside>{noise[5]}</aside></form>"""
        pages.append((f"http://{'www.news' if i else 'lonely'}.example/{i}", html))
        expected.append("\n".join([title, body, item, cell]))
    assert extract(spark, pages) == expected


@pytest.mark.parametrize("chars", [20, 2000])
def test_extracts_exact_article_despite_misleading_or_missing_markup(spark, chars):
    body = prose(random.Random(3), chars)[:chars].strip()
    article = f"<h1>Title</h1><p>{body}</p>"
    comments = "<article><p>First!</p></article><article><p>Agreed</p></article>"
    layouts = [
        f'<form><div class="menu">Menu</div><div>{article}</div></form>',
        f'<div class="content-sidebar-wrap"><div>{article}</div><div class="sidebar">Side</div></div>',
        f'<div><div class="entry-header"><h1>Title</h1></div><div><p>{body}</p></div></div>',
        f'<header>Site</header><div class="post"><header><h1>Title</h1></header><p>{body}</p></div>',
        f'<main><header class="site-header">Site</header><header><h1>Title</h1></header><p>{body}</p></main>',
        f'<div>{article}</div><div><article><h3><a href="/next">Next</a></h3><p>Read on</p></article></div>',
        f"<article>{article}</article><section>{comments}</section>",
        f"<form><article>{article}<section>{comments}</section></article></form>",
        f"<article><h1>Title</h1><article><p>{body}</p></article></article>",
        f'<article>{article}<p style="DISPLAY: none">a<p style="visibility:hidden">b<div itemprop="comment">c</article>',
        f"<nav>{body * 9}</nav><form><div><h2>Title</h2><p>{body}</p></div></form>",
        f"<div>{article}</div><form><h2>Subscribe</h2><p>{body * 9}</p></form>",
        f'<article class="post comments-open">{article}</article>',
        f'<div class="post comments-open">{article}</div><div class="comments-area"><h2>Said</h2>{body * 9}</div>',
        f'<article><h1>Title</h1><section id="related-work"><p>{body}</p></section></article>',
        f'<div><h1>Title</h1><section id="social-impact"><p>{body}</p></section></div>',
        f'<article>{article}<div class="share-box">Pass it on</div></article>',
    ]
    no_article_layout = (
        f'<div class="header"><h1>Site</h1><p>A motto</p><nav>{body}</nav></div>'
    )
    pages = [
        (f"http://site{i}.example", html)
        for i, html in enumerate([*layouts, no_article_layout])
    ]
    assert extract(spark, pages) == [f"Title\n{body}"] * len(layouts) + [""]


@pytest.mark.parametrize("wrapper", ['article class="post comments-open"', "div"])
def test_keeps_headings_and_labels_repeated_across_articles(spark, wrapper):
    rng, pages, expected = random.Random(4), [], []
    for i in range(30):
        title, intro, item, aside = (prose(rng, count) for count in (4, 60, 3, 30))
        aside_class = "related-work" if wrapper != "div" else "remark"
        html = f"""<div>The same greeting on every page</div><{wrapper}><h1>{title}</h1><p>{intro}</p>
            <h2 class="wp-block-heading">Ingredients</h2><ul><li>salt<li>{item}</ul><div><h3>Per portion</h3></div>
            <figure><table><tr><td>Calories</td><td>{200 + i}</td></tr></table></figure>
            <div class="{aside_class}"><p>{aside}</p></div></{wrapper.split()[0]}><div>All rights reserved</div>"""
        pages.append((f"http://recipes.example/{i}", html))
        blocks = [
            title,
            intro,
            "Ingredients",
            "salt",
            item,
            "Per portion",
            "Calories",
            str(200 + i),
            aside,
        ]
        expected.append("\n".join(blocks))
    assert extract(spark, pages) == expected


def test_detects_boilerplate_among_any_number_of_same_tag_siblings(spark):
    rng, pages, expected = random.Random(5), [], []
    for site, counts in enumerate([[6], [7], [40], range(1, 30)]):
        for i in range(20):
            article = [prose(rng, 25) for _ in range(rng.choice(counts))]
            blocks = [f"Welcome to site {site}", *article, f"Come back to site {site}"]
            pages.append(
                (
                    f"http://site{site}.example/{i}",
                    "".join(f"<div>{block}</div>" for block in blocks),
                )
            )
            expected.append("\n".join(article))
    assert extract(spark, pages, ENTROPY_ONLY) == expected


def test_removes_cross_site_boilerplate_but_keeps_syndicated_articles(spark):
    rng = random.Random(6)
    articles = [prose(rng, 50) for _ in range(10)] + [prose(rng, 50)] * 2
    html = "<div><p>{}</p></div><div>This site is run with the best of all free software</div>"
    pages = [
        (f"http://site{i}.example", html.format(article))
        for i, article in enumerate(articles)
    ]
    assert extract(spark, pages, ENTROPY_ONLY) == articles


def test_style_tree_entropies_match_python_reference(spark, as_if_large):
    rng = random.Random(7)
    slogans = [prose(rng, 6) for _ in range(3)]
    articles = [
        "<p>".join(prose(rng, 9) for _ in range(rng.randint(1, 3))) for _ in range(40)
    ]
    pages = [
        (n % 2, outline(f"<div>{rng.choice(slogans)}</div><main>{s}</main>"))
        for n, s in enumerate(articles)
    ]
    branches_by_node = defaultdict(list)
    piece_counts = Counter()
    for site, page in pages:
        for branch in page["branches"][1:]:
            words = {
                word
                for block in branch["blocks"]
                for word in page["texts"][block].split()
            }
            branches_by_node[site, branch["path"]].append(branch | {"words": words})
            piece_counts.update(branch["pieces"])
    expected = []
    for branches in branches_by_node.values():
        style_probs = [
            count / len(branches)
            for count in Counter(branch["style"] for branch in branches).values()
        ]
        doc_freqs = Counter(
            word for branch in branches for word in branch["words"]
        ).values()
        variant_chars = {
            tuple(branch["pieces"]): branch["chars"] for branch in branches
        }
        novel_chars = sum(
            chars * mean(1 / piece_counts[piece] for piece in pieces)
            for pieces, chars in variant_chars.items()
        )
        entropies = -sum(prob * log(prob) for prob in style_probs), mean(
            map(log, doc_freqs)
        )
        expected.append(
            pytest.approx(
                (len(branches), *entropies, novel_chars / sum(variant_chars.values())),
                abs=1e-8,
            )
        )
    rows = [
        {"site": site, "page": i, **page}
        for i, (site, page) in enumerate(pages + pages[:5] * 3)
    ]
    nodes = spark.createDataFrame(
        [(n, *key) for n, key in enumerate(branches_by_node)],
        "number long, site long, path long",
    )
    tree = style_tree(spark.createDataFrame(pa.Table.from_pylist(rows)))
    actual = (
        nodes.selectExpr("number", "xxhash64(site, path) AS node")
        .join(tree, "node")
        .orderBy("number")
    )
    assert (
        list(
            map(
                tuple,
                actual.select(
                    "pages", "style_entropy", "content_entropy", "novelty"
                ).collect(),
            )
        )
        == expected
    )


def test_branch_is_kept_with_high_style_entropy_and_pruned_with_uniform_style():
    def make_node(parent, chars=0, content_entropy=0.0, styles=1):
        metrics = dict(
            chars=chars,
            content_entropy=content_entropy,
            styles=styles,
            style_entropy=log(styles),
        )
        return dict(
            parent=parent,
            zone=UNMARKED,
            pages=20,
            link_share=0,
            novelty=1,
            is_attached=not chars,
            **metrics,
        )

    def is_note_kept(styles: int) -> bool:
        container = make_node(0, styles=styles)
        boilerplate = make_node(2, 300, log(20))
        note = make_node(2, 30)
        return compute_keep_mask(
            [make_node(-1), make_node(0, 1000), container, boilerplate, note],
            PruningSettings(),
        )[-1]

    assert is_note_kept(styles=20) and not is_note_kept(styles=1)


def test_handles_edge_case_pages(spark):
    long_text = prose(random.Random(2), 100_000)
    duplicate_html = "<nav>menu</nav><div>same story<ul><li>same list</ul></div>"
    cases = [
        (("http://a.example/1", None), ""),
        (("http://a.example/2", ""), ""),
        ((None, "<p>no address"), "no address"),
        (("not a url", "bare text"), "bare text"),
        (
            ("http://tied.example", "<div>one half</div><div>two half</div>"),
            "one half\ntwo half",
        ),
        (
            (
                "http://b.example",
                "<nav>menu</nav><article></article><div>small print</div>",
            ),
            "",
        ),
        (
            (
                "http://c.example",
                f'<div><a href="/">Home</a> | <a href="/a">About us</a></div><div>{long_text}</div>',
            ),
            long_text,
        ),
        *[(("http://d.example/copy", duplicate_html), "same story\nsame list")] * 30,
        (
            ("http://d.example/other", "<nav>menu</nav><div>other story</div>"),
            "other story",
        ),
    ]
    assert extract(spark, [page for page, _ in cases]) == [text for _, text in cases]


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []) == []
