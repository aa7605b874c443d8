"""Brute-force reference implementations of the operators, not optimised for speed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import xxhash

from parcelwise.llm.kneser_ney import discounts


def remove_repeated_spans(rows, min_length):
    """Map each document id to its (size in bytes, removed spans, remaining bytes)."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return results


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def leaders(fingerprints: list[int], radius: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


class KneserNey:
    """Dictionary-based reference implementation of an interpolated modified Kneser-Ney model."""

    def __init__(self, texts, order):
        orders = range(1, order + 1)
        self.counts = Counter(
            tokens[i : i + n]
            for tokens in map(self.tokens, texts)
            for n in orders
            for i in range(len(tokens) - n + 1)
        )
        del self.counts[("begin",)]
        self.order = order
        self.followers = defaultdict(dict)
        continuation_counts = Counter(ngram[1:] for ngram in self.counts)
        counts_of_counts = Counter()
        for ngram, count in self.counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == "begin"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram), adjusted_count] += 1
        self.discounts = {
            n: [0, *discounts({f"n{k}": counts_of_counts[n, k] for k in range(1, 5)})]
            for n in orders
        }
        self.totals = {
            context: sum(token_counts.values())
            for context, token_counts in self.followers.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in token_counts.values()
            )
            for context, token_counts in self.followers.items()
        }

    @staticmethod
    def tokens(text):
        return "begin", *(text or "").encode().lower().split(), "end"

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(token, 0)
        discounted_count = count - self.discounts[len(context) + 1][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def figures(self, text):
        tokens = self.tokens(text)
        vocab = self.followers[()]
        counts = [self.counts[(token,)] for token in tokens[1:]]
        total = sum(self.counts[(token,)] for token in vocab)
        base_score = sum(
            log10((count + 0.5) / (total + 0.5 * (len(vocab) + 1))) for count in counts
        )
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        score = sum(
            log10(self.probability(context, token))
            for context, token in zip(contexts, tokens[1:])
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )
