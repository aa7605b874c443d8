"""Main text extraction from web pages using per-host template detection.

Single-page heuristics are unreliable: an article may be shorter than an unmarked sidebar. However, a host renders its
pages from a few templates. Each page therefore votes for the tag-and-class path of its highest-scoring container, Spark
aggregates the votes per host, and a second pass extracts the text using each host's top paths. Only the votes are
shuffled, unless there are too many hosts to broadcast their paths.

The same votes identify template blocks: blocks inside the article that are not marked as boilerplate, but have the same
text and path on most of the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from parcelwise.llm.containers import ScoredPage
from parcelwise.llm.tasks import make_arrow_udf, map_texts, encode_utf8
from parcelwise.operators.joins import salted_join, skewed_join
from parcelwise.operators.ranking import top_per_group
from parcelwise.workspace import materialise

PATHS_PER_HOST = 8
MIN_VOTES = 2
NUMBERLESS_WEIGHT = 0.5
MIN_TEMPLATE_BLOCK_VOTES = 5
TEMPLATE_BLOCK_SHARE = 0.6
MAX_BROADCAST_FIXTURES = 2_000_000

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]/]*\]|[^/?#:]*)"
_VOTE_TYPE = pa.struct(
    {
        "paths": pa.list_(pa.string()),
        "content": pa.int64(),
        "signatures": pa.list_(pa.int64()),
    }
)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the article from each full `html` into a `text` column, replacing any existing column of that name.

    `pages` must also have `page_id` and `url`. `paths` defaults to `select_content_paths(pages)`. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed; the headline is kept.
    A block with a class or id, and the same text and path in most of its host's articles, counts as a notice.
    Character references are decoded, blocks are joined in document order, and whitespace is collapsed to single spaces.

    Null, empty or boilerplate-only `html` produces an empty text. Malformed markup is parsed on a best-effort basis,
    and invalid UTF-8 is replaced with U+FFFD. A page with no host, or none of its host's paths, falls back to its own
    highest-scoring container (the first in a tie). Duplicate rows are preserved, and empty input gives empty output.
    """
    paths = select_content_paths(pages) if paths is None else paths
    ranked_path_ids = sort_array(
        collect_list(struct("rank", F.crc32("path").alias("id")))
    )["id"]
    agg_exprs = ranked_path_ids.alias("path_ids"), array_distinct(
        flatten(collect_list("fixtures"))
    ).alias("fixtures")
    lookup = materialise(paths.groupBy(xxhash64("host").alias("site")).agg(*agg_exprs))
    is_narrow = (
        lookup.agg(zeroifnull(F.sum(size("fixtures")))).first()[0]
        <= MAX_BROADCAST_FIXTURES
    )
    keyed_pages = pages.select(
        struct("*").alias("row"), xxhash64(extract_host("url")).alias("site"), "page_id"
    )
    text = make_arrow_udf(_texts, "string")(
        struct(encode_utf8("row.html").alias("html"), "path_ids", "fixtures")
    )
    extracted = salted_join(
        keyed_pages, lookup, "site", "page_id", "left", is_narrow
    ).select("row", text.alias("text"))
    return extracted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def select_content_paths(
    pages: DataFrame, paths_per_host: int = PATHS_PER_HOST, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return `host`, `path`, `votes` and `rank` for each host's most common main content paths.

    Every page with a host and some prose votes, but votes are deduplicated by content, so a frequently served error
    page cannot dominate. A page votes for its path both with and without numbers. The latter has a lower weight, so it
    only wins when the numbers vary between pages. Ties are broken by longest path, then lexicographically.

    `fixtures` lists the block signatures shared by most pages that voted for the path, so it is at most twice as long
    as a single page's signature list.
    """
    vote = map_texts(
        "html",
        _compute_page_votes,
        "paths array<string>, content long, signatures array<long>",
    )
    page_votes = materialise(
        pages.select(extract_host("url").alias("host"), vote.alias("ballot")).filter(
            "host <> ''"
        )
    )
    grouped = page_votes.withColumn(
        "path", explode(array_distinct("ballot.paths"))
    ).groupBy("host", "path")
    vote_counts = grouped.agg(count_distinct("ballot.content").alias("votes")).filter(
        col("votes") >= min_votes
    )
    weighted_votes = col("votes") * when(
        col("path").contains("#"), NUMBERLESS_WEIGHT
    ).otherwise(1)
    top_paths = top_per_group(
        vote_counts,
        ["host"],
        [weighted_votes.desc(), length("path").desc(), "path"],
        paths_per_host,
    )
    return _with_template_blocks(top_paths, page_votes)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info, port or `www.`, or an empty string if there is none."""
    return coalesce(regexp_extract(lower(url), _HOST, 1), lit(""))


def _with_template_blocks(top_paths: DataFrame, page_votes: DataFrame) -> DataFrame:
    """Add a `fixtures` column with each path's template block signatures.

    A page may have many signatures, so they are grouped by a hash of the host and path.
    """
    path_votes = page_votes.withColumn("path", explode(array_distinct("ballot.paths")))
    template_key = xxhash64("host", "path").alias("template")
    signatures = path_votes.select(
        template_key, "ballot.content", explode("ballot.signatures").alias("signature")
    )
    signature_counts = signatures.groupBy("template", "signature").agg(
        count_distinct("content").alias("pages")
    )
    template_blocks = (
        skewed_join(
            signature_counts.filter(col("pages") >= MIN_TEMPLATE_BLOCK_VOTES),
            top_paths.select(template_key, "votes"),
            "template",
        )
        .filter(col("pages") >= TEMPLATE_BLOCK_SHARE * col("votes"))
        .groupBy("template")
        .agg(sort_array(collect_list("signature")).alias("fixtures"))
    )
    joined = top_paths.select("*", template_key).join(
        template_blocks, "template", "left"
    )
    return joined.select(
        *top_paths.columns, coalesce("fixtures", array()).alias("fixtures")
    )


def _score_pages(htmls: pa.Array) -> Iterator[ScoredPage]:
    return (
        ScoredPage((html or b"").decode(errors="replace")) for html in htmls.to_pylist()
    )


def _compute_page_votes(htmls: pa.Array) -> pa.Array:
    def compute_vote(page: ScoredPage) -> tuple:
        if not page.best:
            return None, None, None
        return (
            page.best.paths,
            crc32(page.text_of([page.best]).encode()),
            page.signatures(page.best),
        )

    return pa.array(list(map(compute_vote, _score_pages(htmls))), _VOTE_TYPE)


def _texts(pages: pa.StructArray) -> Iterator[pa.Array]:
    htmls, path_ids, template_blocks = pages.flatten()
    rows = zip(_score_pages(htmls), path_ids.to_pylist(), template_blocks.to_pylist())
    yield pa.array(
        [
            page.text_of(page.choose(ids or ()), set(signatures or ()))
            for page, ids, signatures in rows
        ],
        pa.string(),
    )
