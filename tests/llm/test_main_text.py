import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm import queries
from podium.llm.host_repeats import compute_repeat_coverage, find_repeated_tokens
from podium.llm.host_shards import build_host_shards
from podium.llm.html_blocks import extract_blocks
from podium.llm.main_text import extract_main_text
from tests.helpers import connect_duckdb
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    random_text,
    sorted_tuples,
    make_df_with_colliding_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def run_extraction(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return sorted(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA), **options).collect()
    )


def unmarked_page(blocks, advert):
    """Build a synthetic page whose markup does not identify the boilerplate."""
    return (
        "<div class=a>Home News Sport Weather Contact us</div>"
        f"<div class=b>{advert}</div>"
        f"<div class=c>{''.join(f'<p>{block}' for block in blocks)}"
        "<div class=d>Liked this story? Tell your friends today</div></div>"
        "<div class=e>All rights reserved by the invented press</div>"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1), st.integers(2, 6)
)
def test_find_repeated_tokens_flags_ngrams_shared_across_pages(pages, length):
    ngrams = [
        {tuple(p[i : i + length]) for i in range(len(p) - length + 1)} for p in pages
    ]
    symbols, page_ids, expected = [], [], []
    for page_id, page in enumerate(pages):
        other_ngrams = set().union(*ngrams[:page_id], *ngrams[page_id + 1 :])
        starts = [
            i for i in range(len(page)) if tuple(page[i : i + length]) in other_ngrams
        ]
        expected += [
            any(0 <= i - s < length for s in starts) for i in range(len(page) + 1)
        ]
        symbols += [*page, 3 + page_id]
        page_ids += [page_id] * (len(page) + 1)
    assert (
        find_repeated_tokens(np.array(symbols), np.array(page_ids), length).tolist()
        == expected
    )


@pytest.mark.parametrize("options", [{}, {"shard_pages": 25}])
def test_repeat_detection_removes_boilerplate_and_keeps_shared_passages(spark, options):
    rng = random.Random(1)
    quote = random_text(rng, 60)
    adverts = [random_text(rng, 9) for _ in range(3)]
    articles = [[random_text(rng, 110), *[quote] * (n % 2)] for n in range(70)]
    articles += [articles[0], [*articles[1], "An update."], ["Short."]]
    pages = [
        (f"https://News.example.org:80/{n}", unmarked_page(blocks, adverts[n % 3]))
        for n, blocks in enumerate(articles)
    ]
    rows = run_extraction(
        spark, [*pages, ("https://other.example.org/", pages[5][1])], **options
    )
    assert [row.text for row in rows[:-1]] == [
        "\n\n".join(blocks) for blocks in articles
    ]
    assert {(row.repeated_words, row.marked_words) for row in rows[:-1]} == {(29, 0)}
    assert rows[-1].repeated_words == 0 and "All rights reserved" in rows[-1].text


def test_sharded_repeat_coverage_matches_unsharded_reference(spark, many_ranges):
    rng, length = random.Random(5), 4
    texts = [(host, random_text(rng, rng.randrange(1, 40), 8)) for host in "ab" * 25]
    rows = [
        (n, f"//{host}/", text)
        for n, (host, text) in enumerate([*texts, *texts[:6] * 4])
    ]
    rows += [(None, "//a/", None)] * 9
    streams = {page: ["|", *page[1].split(), "|"] for page in texts}
    ngrams = {
        page: [tuple(stream[i : i + length]) for i in range(len(stream) - length + 1)]
        for page, stream in streams.items()
    }
    expected = []
    for page, stream in streams.items():
        other_ngrams = set().union(
            *[ngrams[p] for p in ngrams if p != page and p[0] == page[0]]
        )
        starts = [i for i, ngram in enumerate(ngrams[page]) if ngram in other_ngrams]
        word_positions = range(1, len(stream) - 1)
        covered = sum(
            any(0 <= i - start < length for start in starts) for i in word_positions
        )
        expected.append((page[0], len(word_positions), covered))

    pages_df = spark.createDataFrame(rows, "id bigint, url string, html string")
    coverage_df = compute_repeat_coverage(
        build_host_shards(pages_df, shard_bytes=2**20, shard_pages=2), length
    )
    assert sorted_tuples(
        coverage_df.select("host", "words", "covered").collect()
    ) == sorted_tuples(expected)


def test_removes_notice_repeated_on_two_pages_of_large_host(spark):
    rng = random.Random(6)
    notice = f"<div class=f>{random_text(rng, 12)}</div>"
    articles = [random_text(rng, 50) for _ in range(40)]
    pages = [
        ("//a/", unmarked_page([text], "") + notice * (n < 2))
        for n, text in enumerate(articles)
    ]
    rows = run_extraction(spark, pages, shard_pages=1)
    assert [row.text for row in rows] == articles
    assert rows == run_extraction(spark, pages)


def test_extracts_article_from_different_layouts(spark):
    layouts = [
        "<table><tr><td>{menu}<td>{article}<td>{advert}</table><div>{legal}</div>",
        "<div><div>{menu}</div><div>{article}</div><div>{advert}</div></div><div>{legal}</div>",
        "<div class=c1>{menu}</div><div class=c2 id=post-{n}>{article}</div><p class=c3>{legal}",
        "<form><div class=x>{menu}</div><div class=content-sidebar-wrap>{article}</div></form>",
    ]
    rng = random.Random(3)
    article_template = "<h1>{}</h1><p>{}<p>{}</p>"
    boilerplate = {name: random_text(rng, 40) for name in ("menu", "advert", "legal")}
    articles = [
        (f"Title {n}", random_text(rng, 20), random_text(rng, 9)) for n in range(6)
    ]
    pages = [
        (
            f"//host{host}/",
            layout.format(n=n, article=article_template.format(*blocks), **boilerplate),
        )
        for host, layout in enumerate(layouts)
        for n, blocks in enumerate(articles)
    ]
    expected = [*map("\n\n".join, articles)] * len(layouts)
    assert [row.text for row in run_extraction(spark, pages)] == expected


def test_keeps_inset_shared_only_by_republished_pages(spark):
    rng = random.Random(4)
    story = random_text(rng, 100)
    inset = random_text(rng, 20)
    articles = [[random_text(rng, 50)] for _ in range(3)]
    articles += [
        [story, f"{update}<div class=inset>{inset}</div>"]
        for update in ("Old.", "New.")
    ]
    rows = run_extraction(
        spark, [("//a/", unmarked_page(blocks, "")) for blocks in articles]
    )
    assert rows[-1].text == f"{story}\n\nNew.\n\n{inset}"


def test_uses_markup_to_remove_boilerplate_on_single_page_host(spark):
    page = """<!DOCTYPE html><html><head><title>Tab <b></title><style>p{}</style></head>
        <body class="single has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div id="cookie-notice">We use cookies</div><p>Teaser</p><main><div>Beside</div>
        <article><header><h1>The  &lt;Title&gt;</h1><span>By nobody</span></header>
        <P title="a > b">One<b>word</b>,\n two<br>three &amp;amp; 1 < 2 &#x1F40E;<!-- <p>no -->
        <script>if (a<b) write("</p>")</script><p hidden>Unseen</p>
        <div class="ad-slot"><p>Buy now</p></div><ul><li>First<li><a href=/x>Second</a></ul>
        <form><label>Mail</label><button>Send</button></form>
        <section id=comments><article><p>A made-up reader comment</p></article></section>
        <p>Last</article></main><aside>More</aside><footer>&copy; Us"""
    (row,) = run_extraction(spark, [("http://example.org/a", page)])
    blocks = [
        "The <Title>",
        "Oneword, two three &amp; 1 < 2 🐎",
        "First",
        "Second",
        "Last",
    ]
    assert row.text == "\n\n".join(blocks)


def test_keeps_article_duplicated_on_every_page_of_host(spark):
    text = random_text(random.Random(2), 200)
    pages = [
        ("http://a.example.org/", unmarked_page([text], f"Advert {n}"))
        for n in range(3)
    ]
    assert all(
        text in row.text and "Home" not in row.text
        for row in run_extraction(spark, pages)
    )


def test_returns_one_result_per_row_for_edge_cases_and_duplicates(spark):
    # Synthetic malformed HTML, tested alongside the edge-case texts.
    malformed = [
        "<p",
        "<!--x",
        "<script>x",
        "<a href='x>y",
        "</p></div>",
        "<div>" * 20_000,
    ]
    rows = [(n, None, page) for n, page in enumerate([*EDGE_CASE_TEXTS, *malformed])]
    rows += [
        (None, "no url", "<p>a&#" + "9" * 5000),
        *[(3, "//b/", "<p>one two 3 4 5 6 7")] * 2,
    ]
    pages_df = make_df_with_colliding_columns(
        spark, rows, PAGE_SCHEMA, ["host", "text", "shard"]
    )
    texts = [
        " ".join(re.sub("</?s>", "", text or "").split()) for text in EDGE_CASE_TEXTS
    ]
    texts += [""] * len(malformed) + ["a�", "one two 3 4 5 6 7", "one two 3 4 5 6 7"]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert sorted_tuples(
        row[:3] for row in extract_main_text(pages_df).collect()
    ) == sorted_tuples(expected)


def test_handles_empty_input_and_hosts_without_text(spark):
    assert run_extraction(spark, []) == []
    assert [
        row.text for row in run_extraction(spark, [("//a/", None), ("//a/", "")])
    ] == ["", ""]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &#;!-a\n", "<p", "</", "div", "script", "<!--", "li"]
        )
    )
)
def test_blocks_are_non_empty_and_whitespace_normalised(fragments):
    for block in extract_blocks("".join(fragments), {}):
        assert block.text == " ".join(block.text.split()) != ""


def test_page_texts_match_article_elements(spark, small_data):
    expected = []
    for page_id, url, page in connect_duckdb(small_data).sql("FROM pages").fetchall():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        parts = (
            re.sub("<.*?>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page_id, url, text, len(text)))
    rows = queries.page_texts(spark, small_data).collect()
    assert sorted_tuples(row[:4] for row in rows) == sorted_tuples(expected)
