"""All pages and addresses here are made up for the test, and some are broken on purpose."""

from __future__ import annotations

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from parcelwise.llm import main_text
from parcelwise.llm.containers import ScoredPage
from parcelwise.llm.main_text import (
    extract_main_text,
    extract_host,
    select_content_paths,
)
from parcelwise.operators import joins
from tests.llm.corpora import prose, add_conflicting_columns
from tests.support import collect_sorted_rows

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
TEMPLATES = {
    "semantic": "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>by me"
    '</header>{body}<div class="shareBox">{junk}</div></article><section id="comments"><article>{junk}</article>'
    "</section></main><aside>{junk}</aside><footer>{junk}</footer>",
    "named": '<div id="cookie-notice">{junk}</div><div class="page has-sidebar"><div class="post post-{number} '
    'tag-{title}"><h1>{title}</h1><div class="entry">{body}</div></div><div class="sidebar">{junk}</div></div>{menu}',
    "tables": "<form><table><tr><td>{menu}<td class=c{number}><h1>{title}</h1>{body}<tr><td id=footer>x</table></form>",
    "unnamed": '<div class="k"><div class="q">{menu}</div><div class="col-8"><h2>{title}</h2>{body}</div>'
    '<div class="col-4">{junk}</div></div>',
}


def extract_single_page(html: str) -> str:
    page = ScoredPage(html)
    return page.text_of(page.choose(()))


def site(template: str, num_pages: int = 12) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, expected text) for each page. Every fourth article is shorter than its boilerplate."""
    pages = []
    for page_num in range(num_pages):
        rng = random.Random(page_num)
        title, paragraphs = prose(page_num, 1), [
            prose(rng.random(), 60 if page_num % 4 else 3) for _ in range(3)
        ]
        body = "".join(f"<p>{text}\n" for text in paragraphs)
        boilerplate = f"<p>{prose(rng.random(), 40)}</p>"
        html = TEMPLATES[template].format(
            menu=MENU, title=title, body=body, junk=boilerplate, number=page_num
        )
        pages.append(
            (
                f"https://{template}.example.org/{page_num}",
                html,
                " ".join([title, *paragraphs]),
            )
        )
    return pages


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row[:2]) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def collect_texts(extracted_df) -> list[str]:
    return [
        text for _, text in collect_sorted_rows(extracted_df.select("page_id", "text"))
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p>a<b>b</b>c<br>d</p><p>e\n\t f&nbsp;g", "abc d e f g"),
        (
            "<P>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &bogus;",
            "<p> &amp; ééé &bogus;",
        ),
        (
            '<title>t</title><script>x = "</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            '<article>a <span class="ad">no</span><a href=/x/>link</a> <i hidden>no</i><svg/>z</article>',
            "a link z",
        ),
        (
            "<article>a<div class=ad>no</div>b<form>no<button>no</button></form> and more</article>",
            "a b and more",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            '<div><section><p>the long part</section><section><p>b</section></div><p role="alert">no',
            "the long part b",
        ),
        (
            '<div class="sidebar-layout"><h1>Title</h1><p>a story<div class="sidebar">no</div></div>',
            "Title a story",
        ),
        ("</div></p><article><p>cut <b>off <a href='x", "cut off"),
        (
            f"<nav>no</nav>{MENU}<div class=ad>no</div><article></article><footer>no</footer>",
            "",
        ),
        ("&#" + "9" * 5_000 + ";", "�"),
        (
            '<article><pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre></article>',
            "x = 1 # one",
        ),
        (
            '<article><table><thead><tr class="header"><th>Year</thead><tr><td>2020</table></article>',
            "Year 2020",
        ),
        (
            '<p>no</p><div class="story ad-free comments-enabled"><p>the whole story</div>',
            "the whole story",
        ),
        (
            '<article>a<section id="related-work"><h2>2. Related work</h2>b</section>',
            "a 2. Related work b",
        ),
        (
            '<article><h2><span id="Side_effects">Side effects</span></h2><p id="side-box">no</article>',
            "Side effects",
        ),
        (
            '<article>a story<section id="reader-comments"><h2>Reader comments</h2>no</section></article>',
            "a story",
        ),
    ],
    ids=range(18),
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "</b>", "<!--", '<p x="', "<script ", "<b><p>", "<", "&"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start = time.process_time()
    assert extract_single_page("<p>kept</p>" + unit * 50_000).startswith("kept")
    assert time.process_time() - start < 10


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <li> <td> </ul> <b> </b> <br> <h1> <section> x y".split()
        )
    )
)
def test_preserves_article_words_with_misnested_tags(tokens):
    assert extract_single_page(f"<article>{' '.join(tokens)}").split() == [
        token for token in tokens if token in "xy"
    ]


def test_host_content_paths_correct_single_page_extraction_errors(spark):
    rows = [row for template in TEMPLATES for row in site(template)]
    assert sum(extract_single_page(html) != text for _, html, text in rows) == 3
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == [
        text for *_, text in rows
    ]
    assert collect_sorted_rows(
        select_content_paths(make_pages_df(spark, rows))
        .filter("rank = 1")
        .select("host", "path", "votes")
    ) == [
        ("named.example.org", "/body/div.page/div.post.post-#", 12),
        ("semantic.example.org", "/body/main/article", 12),
        ("tables.example.org", "/body/form/table/tr/td.c#", 12),
        ("unnamed.example.org", "/body/div.k/div.col-8", 9),
    ]


def test_duplicate_pages_vote_once_and_skewed_host_is_salted_in_shuffle_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    rows = site("unnamed") + site("unnamed", 1) * 30
    rows += [
        (
            "https://unnamed.example.org/other",
            "<article>Another template</article>",
            "Another template",
        )
    ]
    assert collect_texts(
        extract_main_text(make_pages_df(spark, [*rows, (None, "x")]))
    ) == [*(text for *_, text in rows), "x"]


@pytest.mark.parametrize("max_broadcast", [1_000, 0])
def test_named_block_shared_by_most_host_articles_is_removed_as_boilerplate(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(main_text, "MAX_BROADCAST_FIXTURES", max_broadcast)
    banner = "Support our work with a gift today."
    licence = "This text may be copied freely."
    shared_quote = prose(99, 9)

    def make_page(
        host: str, page_num: int, is_boilerplate: bool
    ) -> tuple[str, str, str]:
        story = prose(page_num, 80 if page_num else 2)
        quote = shared_quote if page_num % 2 else prose(-page_num - 0.5, 9)
        html = f'<article><div class="k">Steps</div><p class="t">{story}<div class="x{page_num}"><b>{banner}</b></div>'
        html += f'<p class="q">{quote}<p>{licence}</article>'
        return (
            f"//{host}/{page_num}",
            html,
            " ".join(
                ["Steps", story, *[banner] * (not is_boilerplate), quote, licence]
            ),
        )

    rows = [make_page("large", page_num, True) for page_num in range(12)]
    rows += [make_page("copied", page_num % 3, False) for page_num in range(12)]
    body = prose(7, 80)
    rows += [
        ("//same", f'<article>{i}<div class="b">{body}</div></article>', f"{i} {body}")
        for i in range(9)
    ]
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == [
        text for *_, text in rows
    ]


def test_reuses_content_paths_from_previous_crawl_for_new_page(spark):
    new_page, *previous_pages = site("unnamed")
    assert collect_texts(
        extract_main_text(
            make_pages_df(spark, [new_page]),
            select_content_paths(make_pages_df(spark, previous_pages)),
        )
    ) == [new_page[2]]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    rows = [
        (None, None),
        ("", ""),
        ("not a url", " \n"),
        (None, "<p>a"),
        (None, "<p>a"),
        ("//x", f"<p>{long_text}"),
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, rows), "text", "row", "site", "host", "path_ids"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns and collect_texts(extracted_df) == [
        "",
        "",
        "",
        "a",
        "a",
        long_text,
    ]
    invalid_utf8_df = (
        make_pages_df(spark, [(None, None)])
        .withColumn("html", lit(b"<p>a\xff").cast("string"))
        .replace(0, None)
    )
    assert collect_texts(extract_main_text(invalid_utf8_df)) == ["a�"]
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_host_from_url(spark):
    host_by_url = {
        "HTTP://me@WWW.Example.org:80/a?b": "example.org",
        "//a.b#c": "a.b",
        "http://[::1]:8/": "[::1]",
        "/a": "",
    }
    assert (
        dict(
            spark.createDataFrame(zip(host_by_url), "url string")
            .select("url", extract_host("url"))
            .collect()
        )
        == host_by_url
    )
