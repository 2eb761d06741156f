"""Brute-force Python reference implementations of the corpus operators, not meant to scale."""

import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def base_measures(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def cleaned_texts(rows):
    """Return the text of each (text, host) with boilerplate removed, using default thresholds."""

    def normalize(line):
        return tuple(words(re.sub("[0-9]+", "0", line.lower())))

    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for text, host in rows:
        for line in filter(words, (text or "").split("\n")):
            texts_by_host[host].add(text)
            texts_by_line[host, normalize(line)].add(text)

    def should_keep(line, host):
        count = len(texts_by_line[host, normalize(line)])
        return count <= 5 or 100 * count <= len(texts_by_host[host])

    return [
        "\n".join(line for line in (text or "").split("\n") if should_keep(line, host))
        for text, host in rows
    ]


def shingles(text):
    tokens = words(lower(text))
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_components(texts, threshold_percent):
    """Map each id in {doc_id: text} to its connected component by all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    pairs = [
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(*map(shingle_sets.get, pair))
    ]
    return smallest_reachable(shingle_sets, pairs)


def unigram_scores(training_texts, texts):
    """Return (n_tokens, n_known, base_score) for each text. The empty string represents EOS."""
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), ""]
    )
    denominator = counts.total() + len(counts) + 1
    freqs_by_text = [
        [counts[token] for token in [*words(lower(text)), ""]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(count > 0 for count in freqs),
            sum(math.log10((c + 1) / denominator) for c in freqs),
        )
        for freqs in freqs_by_text
    ]


def maximal_segments(scores, offset=0):
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not any(score > 0 for score in scores):
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *maximal_segments(scores[:a], offset),
        best,
        *maximal_segments(scores[b:], offset + b),
    ]


def best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
