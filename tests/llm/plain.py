"""Brute-force reference implementations of the corpus operators, over texts keyed by id."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def get_ngrams(sequence, n):
    return [
        tuple(sequence[start : start + n]) for start in range(len(sequence) - n + 1)
    ]


def remove_duplicate_spans(texts, ngram_size=13):
    """Return each text's words, excluding those in an n-gram seen in a text with a smaller id."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(tokens, ngram_size))
            if ngram in seen
        ]
        removed = {start + offset for start in starts for offset in range(ngram_size)}
        deduplicated[doc_id] = [
            token for position, token in enumerate(tokens) if position not in removed
        ]
        seen.update(get_ngrams(tokens, ngram_size))
    return deduplicated


def compute_contamination(texts, items, ngram_size=10):
    """Return each text's word count, contaminated word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize_for_index(text):
            for ngram in get_ngrams(tokens, min(ngram_size, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    report = {}
    for doc_id, text in texts.items():
        tokens = tokenize_for_index(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(get_ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        report[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return report


def find_rule_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m)
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def compute_tf_idf_vectors(distinct_texts, shingle_size=5):
    term_freqs = {}
    for text in distinct_texts:
        tokens = words(text.lower())
        term_freqs[text] = Counter(
            get_ngrams(tokens, min(shingle_size, len(tokens))) if tokens else []
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    smoothing = len(term_freqs) / 1000
    idf = {
        shingle: 1 + math.log((len(term_freqs) + smoothing) / (freq + smoothing))
        for shingle, freq in doc_freqs.items()
    }
    return {
        text: {
            shingle: (1 + math.log(count)) * idf[shingle]
            for shingle, count in counts.items()
        }
        for text, counts in term_freqs.items()
    }


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def duplicate_classes(texts, threshold=0.8):
    """Map each id to the smallest id in its near-duplicate cluster by comparing all pairs."""
    cluster_ids = {
        texts[doc_id] or "": doc_id for doc_id in sorted(texts, reverse=True)
    }
    vectors = compute_tf_idf_vectors(cluster_ids)
    for left, right in combinations(vectors, 2):
        if weighted_jaccard(vectors[left], vectors[right]) >= threshold:
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                text: min_id if label == max_id else label
                for text, label in cluster_ids.items()
            }
    return {doc_id: cluster_ids[text or ""] for doc_id, text in texts.items()}
