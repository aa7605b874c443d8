"""Posting lists for a shard of a few megabytes of text, split into blocks of similar documents with one summary each.

A summary is the element-wise maximum of its documents' impact vectors (Bruch, Nardini, Rulli and Venturini,
"Efficient Inverted Indexes for Approximate Retrieval over Learned Sparse Representations", 2024). This implementation
does not prune the index and only rounds maxima up, so the dot product of a summary and a query is a true upper bound
and search is exact.

Term ids are assigned by descending document frequency. A document is retrieved from the posting list of its rarest
query term, so a summary only needs to cover its own term and the more frequent ones. Block size grows with summary
length, which caps the summary bytes per posting. Lists shorter than one block have no summary and are always scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from parcelwise.llm.arrays import expand_ranges, sizes_to_offsets, run_offsets
from parcelwise.llm.texts import Spans, Texts
from parcelwise.llm.varints import decode_varints, encode_varints

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

MAX_DOCS = 10_000
MIN_BLOCK_DOCS = 8
SUMMARY_BYTES_PER_POSTING = 16
BLOCKS_PER_CLUSTER = 4
SKETCH_DIMENSIONS = 24
SKETCH_BATCH_SIZE = 1_024
# Quantisation step. Impacts are below one million, so a quantised impact fits in a byte.
IMPACT_STEP = 4_096

_PACKED_DTYPES = {
    "doc_ids": "<i8",
    "norms": "<i8",
    "docs": "<u2",
    "counts": "u1",
    "members": "<u2",
    "summaries": "u1",
}
SHARD_SCHEMA = pa.schema(
    {
        "n_docs": pa.int64(),
        "terms": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int32()),
    }
    | dict.fromkeys(_PACKED_DTYPES, pa.binary())
)


def extract_terms(texts: pa.Array) -> Spans:
    return Texts.of(texts).ascii_lower().words(TERM_CHARACTER)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 for a corpus of `n_docs` documents with at least one term and `n_terms` term occurrences."""

    n_docs: int
    n_terms: int
    k1_tenths: int = 8
    b_percent: int = 90

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency that gives half the maximum impact, in thousandths."""
        scaled_lengths = (
            lengths.astype(object)
            * (self.b_percent * self.n_docs)
            // max(self.n_terms, 1)
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


def compute_impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1_000 * counts + norms)


@dataclass(frozen=True)
class PostingBlocks:
    """An inverted index shard. Documents are referenced by their index into `doc_ids`.

    Term `t` has `sizes[t]` postings, stored in `docs` (ascending) and `counts` (varint term frequencies). The most
    frequent terms also store their documents in cluster order in `members`, with `t + 1` summary bytes per block.
    """

    n_docs: int
    terms: pa.Array
    sizes: np.ndarray
    doc_ids: np.ndarray
    norms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    members: np.ndarray
    summaries: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array, scoring: Bm25) -> PostingBlocks:
        """Build an index over the full text of up to `MAX_DOCS` documents."""
        words = extract_terms(texts)
        encoded = words.contents().dictionary_encode()
        norms = scoring.norms(words.counts)
        keys = np.sort(encoded.indices.to_numpy().astype(np.int64) << 16 | words.owners)
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        counts = np.diff(offsets)
        sizes = np.bincount(keys >> 16)
        term_order = np.argsort(-sizes.astype(np.int16), kind="stable")
        postings = expand_ranges(sizes_to_offsets(sizes)[term_order], sizes[term_order])
        sizes = sizes[term_order]
        docs = keys[postings] & 0xFFFF
        counts = counts[postings]
        block_arrays = _build_blocks(sizes, docs, counts, norms)
        n_docs = np.count_nonzero(words.counts)
        terms = encoded.dictionary.take(term_order)
        return cls(
            n_docs,
            terms,
            sizes,
            doc_ids,
            norms,
            docs,
            encode_varints(counts).data,
            *block_arrays,
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch, row: int) -> PostingBlocks:
        packed = {
            name: np.frombuffer(batch[name][row].as_py(), dtype)
            for name, dtype in _PACKED_DTYPES.items()
        }
        terms = batch["terms"][row].values
        sizes = batch["sizes"][row].values.to_numpy()
        return cls(batch["n_docs"][row].as_py(), terms, sizes, **packed)

    def to_arrow(self) -> pa.RecordBatch:
        lists = (
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (self.terms, self.sizes.astype(np.int32))
        )
        packed = (
            [np.asarray(getattr(self, name), dtype).tobytes()]
            for name, dtype in _PACKED_DTYPES.items()
        )
        return pa.record_batch([[self.n_docs], *lists, *packed], schema=SHARD_SCHEMA)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of documents that meet the running top-k threshold, updating `top_scores` in place.

        `terms` holds term ids in ascending order. At most `len(top_scores)` documents are returned, none with score 0.
        """
        seen = np.zeros(len(self.doc_ids), bool)
        candidates = [(np.zeros(0, np.int64),) * 2]

        def score_candidates(docs: np.ndarray) -> None:
            if len(docs := np.unique(docs[~seen[docs]])):
                seen[docs], scores = True, self.scores(docs, terms, weights)
                candidates.append((self.doc_ids[docs], scores))
                top_scores[:] = np.sort(np.concatenate([top_scores, scores]))[
                    -len(top_scores) :
                ]

        n_block_terms = int(np.searchsorted(terms, len(self.block_docs)))
        score_candidates(
            self.docs[
                expand_ranges(
                    self._first_posting[terms[n_block_terms:]],
                    self.sizes[terms[n_block_terms:]],
                )
            ]
        )
        for i in reversed(range(n_block_terms)):
            meets_threshold = self.bounds(terms[: i + 1], weights[: i + 1]) >= max(
                top_scores[0], 1
            )
            if meets_threshold.any():
                score_candidates(self.blocks(terms[i])[meets_threshold].ravel())
        ids, scores = map(np.concatenate, zip(*candidates))
        top_indices = np.flatnonzero(scores >= max(top_scores[0], 1))
        top_indices = top_indices[
            np.lexsort((ids[top_indices], -scores[top_indices]))[: len(top_scores)]
        ]
        return ids[top_indices], scores[top_indices]

    def blocks(self, term: int) -> np.ndarray:
        """Return a term's document indices as a matrix with one row per block."""
        return _reshape_with_padding(
            self.members[self._first_posting[term] : self._first_posting[term + 1]],
            self.block_docs[term],
        )

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on the document scores over `terms` for each block of the last term."""
        term = terms[-1]
        summaries = self.summaries[
            self._first_summary[term] : self._first_summary[term + 1]
        ].reshape(-1, term + 1)
        return summaries[:, terms] @ weights * IMPACT_STEP

    def scores(
        self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        keys, impacts = self._postings
        lookup_keys = terms[:, None] << 16 | docs
        indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        return weights @ (impacts[indices] * (keys[indices] == lookup_keys))

    @cached_property
    def block_docs(self) -> np.ndarray:
        return _compute_block_sizes(self.sizes)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.repeat(np.arange(len(self.sizes)) << 16, self.sizes) | self.docs
        return keys, compute_impacts(
            decode_varints(self.counts).view(np.int64), self.norms[self.docs]
        )

    @cached_property
    def _first_posting(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    @cached_property
    def _first_summary(self) -> np.ndarray:
        block_counts = -(-self.sizes[: len(self.block_docs)] // self.block_docs)
        return sizes_to_offsets(block_counts * np.arange(1, len(block_counts) + 1))


def _compute_block_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the number of documents per block for each posting list long enough to fill a block."""
    block_sizes = np.maximum(
        MIN_BLOCK_DOCS, np.arange(len(sizes)) // SUMMARY_BYTES_PER_POSTING + 1
    )
    return block_sizes[block_sizes <= sizes]


def _reshape_with_padding(members: np.ndarray, width: int) -> np.ndarray:
    """Reshape `members` into rows of `width`, padding the last row by repeating the final element."""
    return members.take(
        np.arange(len(members) + -len(members) % width), mode="clip"
    ).reshape(-1, width)


def _build_blocks(
    sizes: np.ndarray, docs: np.ndarray, counts: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build `members` and `summaries`. Clusters are split into equal-sized blocks, as large ones give loose bounds."""
    block_sizes = _compute_block_sizes(sizes)
    offsets = sizes_to_offsets(sizes[: len(block_sizes)])
    members = docs[: offsets[-1]].copy()
    vectors = np.zeros((len(norms), len(block_sizes)), np.uint8)
    quantised_impacts = -(
        -compute_impacts(counts[: offsets[-1]], norms[members]) // IMPACT_STEP
    )
    vectors[members, np.repeat(np.arange(len(block_sizes)), np.diff(offsets))] = (
        quantised_impacts
    )
    sketches = _compute_sketches(vectors)
    summaries = [np.zeros(0, np.uint8)]
    for term, width in enumerate(block_sizes.tolist()):
        postings = members[offsets[term] : offsets[term + 1]]
        postings[:] = postings[
            _by_cluster(
                sketches[postings], len(postings) // (width * BLOCKS_PER_CLUSTER) + 2
            )
        ]
        summaries.append(
            vectors[_reshape_with_padding(postings, width), : term + 1]
            .max(axis=1)
            .ravel()
        )
    return members, np.concatenate(summaries)


def _compute_sketches(vectors: np.ndarray) -> np.ndarray:
    """Apply a random projection that approximately preserves distances between the impact vectors."""
    projection = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], SKETCH_DIMENSIONS), np.float32
    )
    batches = np.array_split(vectors, len(vectors) // SKETCH_BATCH_SIZE + 1)
    return np.concatenate([batch.astype(np.float32) @ projection for batch in batches])


def _by_cluster(sketches: np.ndarray, count: int) -> np.ndarray:
    """Return indices sorted by cluster, using one k-means step with `count` evenly spaced documents as centroids."""
    squared_norms = (sketches * sketches).sum(axis=1)
    centroid_indices = np.arange(count) * len(sketches) // count
    return np.lexsort(
        (
            squared_norms,
            (
                sketches @ sketches[centroid_indices].T
                - squared_norms[centroid_indices] / 2
            ).argmax(axis=1),
        )
    )
