"""Test the suffix array against a naive sort, and main text extraction on synthetic sites."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from markbook.llm import queries
from markbook.llm.host_suffixes import SuffixGroups, find_anchors, build_suffix_array
from markbook.llm.html_blocks import extract_text_blocks
from markbook.llm.main_text import ExtractionOptions, extract_main_text
from tests.llm.corpus import create_df, random_text, stored, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, **options):
    rows = extract_main_text(
        create_df(spark, pages, PAGES_SCHEMA), ExtractionOptions(**options)
    ).collect()
    return [row.text for row in sorted(rows)]


@pytest.mark.parametrize("depth", [1, 2, 5, 6, 200])
def test_suffixes_are_sorted_to_the_given_depth(depth):
    tokens = random.Random(depth).choices(range(3), k=120)
    suffix_array, matches_previous = build_suffix_array(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert suffix_array.tolist() == sorted(
        range(120), key=lambda start: tokens[start : start + depth]
    )
    assert matches_previous.tolist() == [
        i > 0 and prefixes[i] == prefixes[i - 1] for i in range(120)
    ]


def test_token_spread_counts_distinct_pages_and_ignores_matches_across_page_boundaries():
    rng = random.Random(8)
    pages = [rng.choices(range(3), k=rng.randrange(1, 30)) for _ in range(12)]
    page_counts = Counter(
        ngram
        for page in pages
        for ngram in {tuple(page[i : i + 4]) for i in range(len(page) - 3)}
    )
    expected = [
        max(
            1,
            *(
                page_counts[tuple(page[i : i + 4])]
                for i in range(max(pos - 3, 0), pos + 1)
            ),
        )
        for page in pages
        for pos in range(len(page))
    ]
    page_indices = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    groups = SuffixGroups(
        np.concatenate(pages), page_indices, 4, chosen=np.ones(len(page_indices), bool)
    )
    assert (
        groups.token_spread(groups.page_counts(np.ones(len(pages), bool))).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [2, 3, 6])
@pytest.mark.parametrize("alphabet", [2, 10_000])
def test_anchors_depend_on_local_tokens_and_have_bounded_gaps(length, alphabet):
    hashes = random.Random(length).choices(range(alphabet), k=2_000)
    substrings = [hashes[i : i + length] for i in range(len(hashes) - length + 1)]
    is_anchor = find_anchors(np.array(hashes), length)[: len(substrings)]
    assert is_anchor.tolist() == [
        min(substring) in (substring[0], substring[-1]) for substring in substrings
    ]
    assert (
        np.diff(np.flatnonzero(is_anchor), prepend=-1, append=len(is_anchor)).max()
        < length
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c&nbsp;&amp;lt;\n &#233;<br>d<p>1 < 2",
            ["a bc &lt; é", "d", "1 < 2"],
        ),
        (
            "<title>t</title><SCRIPT>x = '</p>'</script ><style>p {}</style>a<!-- <p> -->b<script>open",
            ["ab"],
        ),
        (
            "<p title='a > b'>c</i></div>d</p><p hidden>e</p><ul><li>f<li>g</ul>",
            ["c", "d", "f", "g"],
        ),
        (
            '<nav><a>m</nav><p>a <span class="ad-slot">buy</span>b</p><div id="comments"><p>c</div>',
            ["a b"],
        ),
        ('<p class="notice">a<br>b</p><p>c</p>', ["c"]),
        (
            "<article><header><h1>Title</h1>by X</header><p>a</p><form>b</form></article>",
            ["Title", "a"],
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>a</p><aside>b</aside></div></form>',
            ["Title", "a"],
        ),
        pytest.param(
            "<div>" * 50_000 + "a&#" + "9" * 9_000 + ";" + '<a b="' * 50_000,
            ["a�"],
            id="hostile",
        ),
    ],
)
def test_splits_html_into_text_blocks(markup, blocks):
    assert [
        block.text for block in extract_text_blocks(markup) if not block.is_furniture
    ] == blocks


@pytest.mark.parametrize("slice_bytes", [1 << 20, 20_000])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, slice_bytes):
    menu, notice, quote = (random_text(12, seed) for seed in (1001, 1002, 1003))
    articles = [
        [
            random_text(5, n),
            random_text(40, n + 100),
            quote if n % 3 == 0 else random_text(9, n + 200),
        ]
        for n in range(60)
    ]
    pages = [
        (
            n,
            (
                f"https://News.example.org:8080/{n}"
                if n % 2
                else f"http://news.example.org?page={n}"
            ),
            f"<div><div>Home</div><div>{menu}</div></div><h2>{title}</h2><div><p>{first}</p><p>{second}</p></div>"
            f"<div>Page {n} {notice}</div><div><a href='/'>{random_text(8, n + 300)}</a></div>",
        )
        for n, (title, first, second) in enumerate(articles)
    ]
    other_host_page = (
        60,
        "http://other.example.org/",
        f"<div>{menu}</div><div>{random_text(30, 400)}</div>",
    )
    expected = [*map("\n".join, articles), f"{menu}\n{random_text(30, 400)}"]
    assert (
        extract_texts(spark, [*pages, other_host_page], slice_bytes=slice_bytes)
        == expected
    )


def test_removes_host_template_from_articles_but_keeps_text_shared_by_few_pages(spark):
    template = random_text(10, seed=1001)
    shared_text = random_text(50, seed=1002)
    texts = [shared_text if n < 4 else random_text(50, n) for n in range(12)]
    pages = [
        (
            n,
            "http://example.org/",
            f"<p>{random_text(7, n + 100)}</p><article><p>{text}</p><p>{template}</p></article>",
        )
        for n, text in enumerate(texts)
    ]
    mirror_pages = [
        (
            n,
            "http://mirror.example.org/",
            f"<nav>{n}</nav><div><p>{shared_text}</p></div>",
        )
        for n in range(12, 24)
    ]
    assert extract_texts(spark, pages + mirror_pages) == texts + [shared_text] * 12


@pytest.mark.parametrize("slice_bytes", [1 << 20, 10_000, 300])
def test_removes_footer_shared_by_two_pages_and_counts_duplicates_once_for_any_slice_size(
    spark, slice_bytes
):
    articles = [random_text(80, n) for n in range(40)]
    footers = [
        random_text(15, 1_000 + n // 2) if n < 20 else random_text(15, 2_000 + n)
        for n in range(40)
    ]
    markups = [
        f"<div>{article}</div><div>{footer}</div>"
        for article, footer in zip(articles, footers, strict=True)
    ]
    expected = [
        articles[n] if n < 20 else f"{articles[n]}\n{footers[n]}" for n in range(40)
    ]
    template = random_text(10, seed=3_000)
    duplicate_text = random_text(30, seed=3_001)
    # Without deduplication, the template would appear on only a third of the host's pages and would not be removed.
    mirror_markups = (
        [f"<article><p>{article}<p>{template}</article>" for article in articles[:20]]
        + [duplicate_text] * 40
        + [None]
    )
    pages = [(n, "http://example.org/", markup) for n, markup in enumerate(markups)]
    pages += [
        (n, "http://mirror.example.org/", markup)
        for n, markup in enumerate(mirror_markups, 40)
    ]
    assert extract_texts(spark, pages, slice_bytes=slice_bytes) == expected + articles[
        :20
    ] + [duplicate_text] * 40 + [""]


def test_pages_are_parsed_and_shuffled_once(spark, small_dir):
    articles_df = queries.extract_articles(spark, small_dir)
    assert articles_df.count() == len(articles_df.collect())
    final_plan = (
        articles_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("MapInArrow") == 1


HTML_TEMPLATES = [
    "<div class=a>{menu}</div><div class=b><h1>{title}</h1><p>{one}<p>{two}</div><div class=c>{remarks}</div>",
    "<h1>{title}</h1><div class=b><div>{one}</div><div>{two}</div></div><div class=c>{remarks}</div><p>{teaser}",
    "<table><tr><td class=a>{menu}<td class=b><h1>{title}</h1>{one}<br><br>{two}<td class=c>{teaser}<br>more</table>",
    "<main><article><h1>{title}</h1><div><p>{one}</div><p>{two}</article><article>{teaser}</article>{remarks}</main>",
    "<div class=b><section><h1>{title}</h1><p>{one}</section><section><p>{two}</section></div>{menu}{remarks}",
]


def test_removes_unlabelled_comments_and_teasers_on_single_page_hosts(spark):
    article = {
        "title": random_text(6, seed=1),
        "one": random_text(50, seed=2),
        "two": random_text(30, seed=3),
    }
    boilerplate = {
        "menu": "".join(
            f"<li><a href=/>{random_text(2, seed)}</a>" for seed in range(10, 15)
        ),
        "remarks": "".join(
            f"<div class=d><b>{random_text(1, seed)}</b><p>{random_text(40, seed)}</div>"
            for seed in range(20, 26)
        ),
        "teaser": random_text(25, seed=4),
    }
    pages = [
        (n, f"http://{n}.example.org/", template.format(**article, **boilerplate))
        for n, template in enumerate(HTML_TEMPLATES)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article.values())] * len(
        HTML_TEMPLATES
    )


def test_edge_cases_return_one_row_per_input_row(spark):
    text = random_text(30, seed=1)
    long_text = random_text(100_000, seed=2)
    cases = [
        (1, None, None, ""),
        (2, "http://example.org/", "", ""),
        (3, "http://example.org/", "<nav>menu</nav>", ""),
        (None, "no url", f"<p>{text}", text),
        (None, "no url", f"<p>{text}", text),
        (4, None, long_text, long_text),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    rows = extract_main_text(
        pages_df.withColumns({"text": F.lit(1), "host": F.lit(2)})
    ).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


def test_job_extracts_article_from_each_page(spark, medium_dir):
    expected = []
    for page in stored(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        map(tuple, queries.extract_articles(spark, medium_dir).collect())
    ) == sorted(expected)
