"""Tests for main text extraction from HTML pages. All pages and hosts are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartquote.llm import main_text, queries
from cartquote.llm.frames import read_table
from cartquote.llm.markup import read_blocks
from cartquote.llm.suffix_array import PageStream, build_suffix_array
from tests.llm.samples import sort_rows, generate_text, table

SCHEMA = "page_id long, url string, html string"
SHARED_SENTENCE = "a stitch in time saves nine or so they say around here"

# Only the first layout identifies its boilerplate through semantic markup.
LAYOUTS = {
    "marked": """<body class=has-sidebar><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div class=content-sidebar-wrap><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad slot">{advert}</div><p>Thanks for reading, do come back tomorrow.</article>
        <section id=comments><article><p>{comment}</article></section></main><aside>{advert}</aside>
        </div><form><p>Your address</form><footer>Imprint</footer>""",
    "opaque": """<div class=x1>Welcome to the finest site on this side of the river</div>
        <div class=x2><h1>{title}</h1><div class=x3>{body}<div class=x4>{rotating}</div></div></div>
        <div class=x5><div class=x6><p>{comment}</p></div></div><div class=x7>Imprint</div>""",
    "flat": """<p><a href=/a>{advert}</a></p><p>Page {number} was served to you by our tireless
        volunteers, who deserve a round of applause</p><h1>{title}</h1>{body}<p>Imprint</p>""",
}


def make_site_pages(layout: str, first_id: int, num_pages: int) -> list[tuple]:
    """Build page rows with expected text. Some articles share a sentence; some are duplicates."""
    rng, rows = Random(first_id), []
    for i in range(num_pages):
        article_rng = Random(first_id + max(i, 2))
        title, paragraphs = generate_text(article_rng, 5), [
            generate_text(article_rng, 30) for _ in range(3)
        ]
        paragraphs[1:1] = [SHARED_SENTENCE] * (i % 5 == 4)
        page = LAYOUTS[layout].format(
            number=i,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            advert=generate_text(rng, 9),
            comment=generate_text(rng, 25),
            rotating=generate_text(Random(i % 4), 12),
        )
        url = f"https://{layout}.example/{i}"
        rows.append((first_id + i, url, page, "\n".join([title, *paragraphs])))
    return rows


SITE_PAGES = [
    *make_site_pages("marked", 0, 6),
    *make_site_pages("opaque", 100, 200),
    *make_site_pages("flat", 400, 8),
]
LONG_TEXT = generate_text(Random(1), 60_000)
EDGE_CASE_PAGES = [
    (900, None, None, ""),
    (901, "no scheme", "", ""),
    (902, None, "just  text &amp; no tags", "just text & no tags"),
    (903, "http://long.example/", "<div>" * 20_000 + LONG_TEXT, LONG_TEXT),
    *[(904, "http://copies.example/", f"<p>{SHARED_SENTENCE}</p>", SHARED_SENTENCE)]
    * 5,
    *(
        (
            905,
            f"http://{tag}.example/",
            f"<{tag}><h1>Hi</h1>{SHARED_SENTENCE} {n}",
            f"Hi\n{SHARED_SENTENCE} {n}",
        )
        for n in range(5)
        for tag in ("article", "div")
    ),
    (
        906,
        "http://tie.example/",
        "<article id=a>A<p>B</article><article>C<p>D</article>",
        "A\nB",
    ),
    (
        None,
        "http://alone.example/",
        "<div class=a>One.</div><div class=b>Three.",
        "One.\nThree.",
    ),
]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 45))
def test_suffix_array_matches_naive_sort(tokens, depth):
    keys = [tokens.index(token) for token in tokens]
    order, ranks = build_suffix_array(np.array(tokens, np.uint64), depth)
    assert order.tolist() == sorted(range(len(keys)), key=lambda n: keys[n : n + depth])
    prefixes = [keys[n : n + depth] for n in order]
    assert (np.diff(ranks) == 0).tolist() == [
        a == b for a, b in zip(prefixes, prefixes[1:])
    ]


def test_repeats_are_counted_only_across_pages():
    stream = PageStream(pa.array(["a b c d\nx y z x y z", "q b c d", ""]), width=3)
    starts, _, _ = stream.occurrences(np.sort(stream.recurring_windows(2)[0]))
    assert stream.coverage(starts).tolist() == [0.75, 0, 0.75, 0]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p>a\n <B>b</B>c<br>d<P>e &lt;p&gt; &#233;&nbsp;f",
            ["a bc", "d", "e <p> é f"],
        ),
        (
            '<script>"</p><p>x"</script><!-- <p>y --><p title="a>b">1 < 2</p><style>z',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div><table><tr><td>d<td>e", list("abcde")),
        ("<p>a <span hidden><span>b</span>c</span>d<svg/> e</p><!-- open", ["a d e"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["text", "not text", "open ends", "hidden", "huge reference"],
)
def test_read_blocks_handles_malformed_html(markup, texts):
    assert read_blocks(markup)[0] == texts


def test_extracts_articles_from_all_layouts_and_edge_cases(spark):
    rows = SITE_PAGES + EDGE_CASE_PAGES
    result = main_text.extract_main_text(
        table(spark, SCHEMA, [row[:3] for row in rows])
    )
    assert sort_rows(row[:4] for row in result.collect()) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def test_single_page_host_falls_back_to_markup_heuristics(spark):
    layouts = [
        "<table><tr><td><a>Home</a><br><a>Help</a><td><h1>Title</h1>{}<td class=side>More</table>",
        "<div class=c1><h2>Title</h2><div class=c2>{}</div></div><div class=c3><p>Nice!</div>",
        "<div class=post-header><h1>Title</h1></div><div>{}<div class=mainMenu>More</div></div>",
        "<form><div id=header><h1>Site</h1></div><div id=content><h2>Title</h2>{}</div></form>",
        "<main><h1>Title</h1><section>{}</section><div role=dialog>Accept all?</div></main>",
    ]
    body = "<p>The first paragraph.</p><ul><li>An item</li></ul>"
    rows = [
        (n, f"http://{n}.example/", layout.format(body))
        for n, layout in enumerate(layouts)
    ]
    result = main_text.extract_main_text(table(spark, SCHEMA, rows)).collect()
    assert [row.text for row in sorted(result)] == [
        "Title\nThe first paragraph.\nAn item"
    ] * 5


def test_boilerplate_class_keywords_do_not_remove_unique_article_text(spark):
    layouts = [
        "<article><h1>{0}</h1><p>{1}</p><section id=side-effects><p>{2} {3}</section>{4}</article>",
        "<article><h1>{0}</h1><p>{1}</p><p>{2} <span class=share-price>{3}</span></p>{4}</article>",
        "<article class='post social-media'><h2>{0}</h2><p>{1}</p><p>{2} {3}</p>{4}</article>",
        "<article><h1>{0}</h1><p>{1}</p><div id=discussion><p>{2} {3}</div>{4}</article>",
        "<main><h1>{0}</h1><p>{1}</p><section id=side-effects><p>{2} {3}</section>{4}</main>",
    ]
    rng, rows = Random(4), []
    for page_id, layout in enumerate(layouts * 6):
        texts = [generate_text(rng, num_words) for num_words in (5, 60, 20, 2)]
        boilerplate = f"""<div class=share>Tell your friends</div>
            <div class=ad-slot>{generate_text(rng, 9)}</div>
            <div class=related-links><a>{generate_text(rng, 9)}</a></div>"""
        page = layout.format(*texts, boilerplate)
        rows.append(
            (page_id, "http://a.example/", page, "{}\n{}\n{} {}".format(*texts))
        )
    result = main_text.extract_main_text(
        table(spark, SCHEMA, [row[:3] for row in rows])
    ).collect()
    assert [row.text for row in sorted(result)] == [row[3] for row in rows]


def compute_reference_page_shares(pages: list[list[str]]) -> list[list[float]]:
    """Return, for each block, the largest fraction of pages on which 70% of its words recur."""
    streams = [
        [
            (block_idx, word)
            for block_idx, words in enumerate(map(str.split, blocks))
            for word in [None] * max(8 - len(words), 1) + words
        ]
        for blocks in pages
    ]
    windows = [
        [tuple(w for _, w in s[i : i + 8]) for i in range(len(s) - 7)] for s in streams
    ]
    page_counts = Counter(window for page in windows for window in set(page))
    shares = []
    for stream, page in zip(streams, windows):
        counts_by_block = defaultdict(list)
        for i, (block_idx, word) in enumerate(stream):
            if word:
                counts_by_block[block_idx].append(
                    max(map(page_counts.get, page[max(i - 7, 0) : i + 1]))
                )
        shares.append(
            [sorted(n)[len(n) * 3 // 10] / len(pages) for n in counts_by_block.values()]
        )
    return shares


def test_removes_repeated_boilerplate_without_semantic_markup(spark):
    rng = Random(6)
    boilerplate = [generate_text(rng, num_words) for num_words in (1, 3, 9, 25, 12, 12)]
    articles = [[generate_text(rng, 30) for _ in range(3)] for _ in range(60)]
    pages = [
        [
            *boilerplate[:3],
            *article,
            f"{boilerplate[3]} {i}",
            boilerplate[4 + (i % 4 == 0)],
        ]
        for i, article in enumerate(articles)
    ]
    rows = [
        (i, "http://a.example/", "<p>".join(blocks)) for i, blocks in enumerate(pages)
    ]
    result = main_text.extract_main_text(
        table(spark, SCHEMA, rows), min_share=0.1, shard_bytes=9000
    )
    for row, texts, shares, article in zip(
        sorted(result.collect()),
        pages,
        compute_reference_page_shares(pages),
        articles,
        strict=True,
    ):
        retained_blocks, share_by_text = set(row.text.split("\n")), dict(
            zip(texts, shares)
        )
        assert row.n_recurring_blocks == sum(share >= 0.1 for share in shares) > 0
        assert all(share_by_text[text] < 0.61 for text in retained_blocks)
        assert {
            text for text in article if share_by_text[text] < 0.1
        } <= retained_blocks


def test_sharding_preserves_results_and_reuses_shuffle(spark):
    pages = table(spark, SCHEMA, [row[:3] for row in SITE_PAGES])
    unsharded_df = main_text.extract_main_text(pages, min_share=0.2)
    sharded_df = main_text.extract_main_text(pages, min_share=0.2, shard_bytes=1)
    assert sort_rows(sharded_df.collect()) == sort_rows(unsharded_df.collect())
    plan = (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("MapInArrow run") == 1


def test_empty_input_returns_no_rows(spark):
    assert main_text.extract_main_text(table(spark, SCHEMA, [])).collect() == []


def test_sample_page_text_matches_article_elements(spark, sample_folder):
    folder, expected = sample_folder(0.1), {}
    for page in read_table(spark, folder, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(text).split()) for text in re.split("<.*?>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    result = queries.page_articles(spark, folder).select("page_id", "text")
    assert dict(result.collect()) == expected
