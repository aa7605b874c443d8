"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before the search. Their bits are split into more than `radius` blocks, so two
fingerprints within that Hamming distance differ in at most `radius` blocks. Each combination of matching blocks keys
one hash table. Within a bucket, distances are computed on bit planes. The search misses no links, and each bucket
emits only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from parcelwise.llm.arrays import expand_ranges, run_offsets
from parcelwise.llm.bit_slices import BITS, find_components_within_groups
from parcelwise.llm.tasks import map_texts
from parcelwise.llm.texts import Texts
from parcelwise.operators.components import connected_components
from parcelwise.operators.joins import broadcast_if_small, with_group_totals
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import top_per_group
from parcelwise.workspace import materialise

SHINGLE_SEED = 42
TARGET_BUCKET_SIZE = 512
TILE_SIZE = 2_048
NUM_SALTS = 1_024
MAX_ID = 2**63 - 1

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each input row.

    Groups are the connected components formed by linking fingerprints that differ in at most `radius` bits. Texts are
    never truncated. Null texts and texts without words get fingerprint 0 and are linked as usual. Rows that share an
    id are separate documents. `component_id` is null only if every id in the group is null. Empty input gives empty
    output, and columns other than `doc_id` and `text` are ignored.
    """
    members = docs.select(
        col("doc_id").alias("member"), fingerprint("text", shingle).alias("fingerprint")
    )
    return group_fingerprints(members, radius).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Only one copy of an exact duplicate is kept.
    """
    keys = {
        "id": coalesce(col("doc_id").cast("long"), lit(MAX_ID)),
        "hash": xxhash64("text"),
    }
    key_cols = [key.alias(name) for name, key in keys.items()]
    members = docs.select(
        struct(*key_cols).alias("member"),
        fingerprint("text", shingle).alias("fingerprint"),
    )
    representatives = (
        group_fingerprints(members, radius)
        .filter(col("member") == col("leader"))
        .select("member.*")
    )
    unique_rows = top_per_group(
        docs.select(*key_cols, struct("*").alias("row")), list(keys), list(keys), 1
    )
    return unique_rows.join(representatives, list(keys), "left_semi").select("row.*")


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle` words forms one shingle.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle), "long")


def group_fingerprints(
    members: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Link fingerprints within `radius` bits and label each `member` with its component's minimum as `leader`."""
    if not 0 <= radius < 16:
        raise ValueError("radius must be from 0 to 15 bits")
    # Salt the join key to avoid skew: one fingerprint may account for a third of all rows.
    members = materialise(members).withColumn(
        "salt", pmod(xxhash64("member"), lit(NUM_SALTS))
    )
    partial_mins = materialise(
        members.groupBy("fingerprint", "salt").agg(F.min("member").alias("least"))
    )
    fingerprints = materialise(partial_mins.select("fingerprint").distinct())
    components = connected_components(
        _build_similarity_edges(fingerprints, radius, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    labelled = partial_mins.join(components, "fingerprint", "left")
    labelled = materialise(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = with_group_totals(
        labelled, ["component"], "least", F.min("least").alias("leader")
    )
    return members.join(representatives, ["fingerprint", "salt"]).select(
        "member", "fingerprint", "leader"
    )


def build_table_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return each hash table's key bitmask. Larger corpora use longer keys, and more tables to preserve recall."""
    num_blocks = radius + 1
    while (
        num_blocks < 2 * radius
        and num_fingerprints >> BITS * (num_blocks - radius) // num_blocks
        > TARGET_BUCKET_SIZE
    ):
        num_blocks += 1
    block_sets = combinations(range(num_blocks), num_blocks - radius)
    return [
        sum(1 << bit for bit in range(BITS) if bit % num_blocks in key_blocks)
        for key_blocks in block_sets
    ]


def _build_similarity_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Build enough edges to connect similar fingerprints. Skewed buckets are tiled, with one cell per tile pair."""
    count = fingerprints.count()
    masks = (
        np.array(build_table_masks(count, radius), np.uint64).view(np.int64).tolist()
    )
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries = fingerprints.withColumn("bucket", explode(buckets))
    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    entries = entries.join(
        broadcast_if_small(tile_counts.filter("tiles > 1")), "bucket", "left"
    ).fillna({"tiles": 1})
    entries = entries.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
    tile = pmod(xxhash64("fingerprint"), "tiles")
    cell = xxhash64("bucket", least(tile, "partner"), greatest(tile, "partner"))
    cells = entries.select(cell.alias("cell"), "fingerprint")
    cells = cells.repartition(
        task_count(fingerprints.sparkSession, count * len(masks)), "cell"
    )
    return cells.sortWithinPartitions("cell").mapInArrow(
        partial(_link_cells, radius), "node long, other long"
    )


def _link_cells(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_spanning_forest(
        cells: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        roots = fingerprints[
            find_components_within_groups(
                fingerprints.view(np.uint64), run_offsets(cells), radius
            )
        ]
        return pa.record_batch(
            {
                "node": fingerprints[roots != fingerprints],
                "other": roots[roots != fingerprints],
            }
        )

    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield build_spanning_forest(*complete)
    yield build_spanning_forest(*pending)


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    words = Texts.of(texts).ascii_lower().words()
    delimited = Texts.of(pc.binary_join_element_wise(words.contents(), b"", b" "))
    counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    first = expand_ranges(words.bounds[:-1], counts)
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    starts = delimited.offsets[first]
    ends = delimited.offsets[np.minimum(first + shingle, words.bounds[doc_idx + 1])] - 1
    data = delimited.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(data[start:end], SHINGLE_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
