"""Finding credentials in text, by fixed rules and by formats learned from labelled credentials.

The rules catch a secret that a keyword or a well-known shape gives away. What they catch also
serves as labelled examples, from which ``automata`` infers one format per label. The tokens of the
corpus and their parts are then scored by how much likelier a format makes them than ordinary text
does. That finds the same kinds of credential where they stand without a keyword.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace
from functools import cache
from itertools import accumulate, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.arrays import flat_bytes, integers_at, text_slices, text_udf
from leadlake.llm.automata import Automaton, learn_automaton
from leadlake.llm.frames import store


class Rule(NamedTuple):
    """A pattern whose match is a finding if its last group, the credential, is long enough."""

    pattern: re.Pattern
    min_length: int


_KEYWORD = "(?i)(password|passwd|secret|token|api_?key)"
RULES = {
    "assign": Rule(
        re.compile(rf"""{_KEYWORD}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A), 6
    ),
    "access": Rule(re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    "hex": Rule(re.compile(r"([0-9a-f]{24,})"), 24),
}
# The kind of a finding that no rule made.
LEARNED = "learned"
MAX_LABELS = 256
MAX_EXAMPLE_LENGTH = 256

# A token this long is scored by every format, even if all of its credentials are longer.
_LONG_TOKEN = 16
# A token of more than so many characters, without the punctuation around it.
_CANDIDATE = r"(?=[A-Za-z0-9])[A-Za-z0-9+/_.-]{%d,}[A-Za-z0-9+/_-]=*"
# What does not count towards the length of a token.
_PADDING = r"^[^A-Za-z0-9]+|[^A-Za-z0-9+/_-]+$"
_PIECE = re.compile(r"[^/.]+")
_FINDINGS = "array<struct<kind string, start int, end int, label string, bits double>>"
_FINDING = pa.struct(
    {
        "kind": pa.utf8(),
        "start": pa.int32(),
        "end": pa.int32(),
        "label": pa.utf8(),
        "bits": "f8",
    }
)
# The share of ordinary text's probability that is spread evenly over all bytes.
_SMOOTHING = 0.1


def find_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    min_bits: float = 16.0,
    max_examples: int = 1000,
) -> DataFrame:
    """``docs`` with ``secrets``: structs of ``kind``, ``start``, ``end``, ``label`` and ``bits``.

    Offsets count code points and ends are exclusive. Findings are ordered by start, then as in
    ``RULES``. A rule's finding spans its whole match. A ``LEARNED`` one is a token outside those
    that the format ``label`` makes at least 2 ** ``min_bits`` times likelier than ordinary text.
    Formats come from the rules' own findings and from ``labelled`` (``label``, ``credential``).

    A format scores the tokens that are as long as its shortest credential, and all of 16 or more
    characters. In a token that is no finding, such as a path, each piece between slashes and dots
    is scored too, and so is each run of pieces.

    Each row is scanned whole and on its own. A null or empty text has no findings.
    """
    examples = rule_credentials(docs)
    if labelled is not None:
        examples = examples.unionByName(labelled.select("label", "credential"))
    formats = learn_formats(examples, max_examples)
    ordinary = _ordinary_text(docs)
    shortest = min((each.min_length for each in formats.values()), default=_LONG_TOKEN)
    candidate = re.compile(_CANDIDATE % (shortest - 1))

    def scan(texts: pa.Array) -> pa.Array:
        judge = cache(lambda token: _credentials_in(token, formats, ordinary, min_bits))
        found = [
            _findings(text, matches, candidate.finditer(text) if formats else (), judge)
            for text, matches in zip(texts.to_pylist(), _rule_matches(texts))
        ]
        return pa.array(found, pa.list_(_FINDING))

    return docs.withColumn("secrets", text_udf(scan, _FINDINGS)("text"))


def rule_credentials(docs: DataFrame) -> DataFrame:
    """Each ``credential`` that a rule finds, with the rule's name as its ``label``."""
    example = pa.struct({"label": pa.utf8(), "credential": pa.utf8()})

    def extract(texts: pa.Array) -> pa.Array:
        found = [
            [(kind, match[match.lastindex]) for kind, match in matches]
            for matches in _rule_matches(texts)
        ]
        return pa.array(found, pa.list_(example))

    examples = text_udf(extract, "array<struct<label string, credential string>>")(
        "text"
    )
    return docs.select(F.inline(examples))


def learn_formats(
    examples: DataFrame, max_examples: int = 1000
) -> dict[str, Automaton]:
    """An automaton for each ``label``, from at most ``max_examples`` distinct credentials of it.

    They are chosen by hash. Null and empty credentials are no examples, nor are those longer than
    ``MAX_EXAMPLE_LENGTH``. More than ``MAX_LABELS`` labels are refused. A format's ``min_length``
    admits the shortest example of its label, whether that was chosen or not.
    """
    usable = F.col("label").isNotNull() & F.length("credential").between(
        1, MAX_EXAMPLE_LENGTH
    )
    distinct = store(
        examples.where(usable).select("label", "credential").distinct(), "credentials"
    )
    length = F.nullif(F.length(F.regexp_replace("credential", _PADDING, "")), F.lit(0))
    least = F.least(F.min(length), F.lit(_LONG_TOKEN))
    totals = distinct.groupBy("label").agg(F.count("*"), least).take(MAX_LABELS + 1)
    counts = {label: count for label, count, _ in totals}
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    # Each task draws its share of about twice the sample, so no label is gathered in one task.
    count_of = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))
    draw = F.pmod(
        F.xxhash64("credential"), count_of.cast("map<string, bigint>")[F.col("label")]
    )
    drawn = (
        distinct.select("label", draw, "credential")
        .where(draw < 2 * max_examples)
        .collect()
    )
    learned = {
        label: learn_automaton(row.credential for row in islice(rows, max_examples))
        for label, rows in groupby(sorted(drawn), lambda row: row.label)
    }
    shortest = {label: length for label, _, length in totals}
    return {
        label: replace(each, min_length=shortest[label])
        for label, each in learned.items()
    }


def _rule_matches(texts: pa.Array) -> list[list[tuple[str, re.Match]]]:
    """Each text's matches, rule by rule. Arrow's faster engine first picks the texts with any."""
    matches = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(match[match.lastindex]) >= min_length:
                    matches[row].append((kind, match))
    return matches


def _ordinary_text(docs: DataFrame) -> list[list[float]]:
    """For each byte, the log2 probability of each byte after it, counted over all texts."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                data, _ = flat_bytes(
                    pc.binary_join_element_wise(" ", " ", batch["text"][part])
                )
                counts += np.bincount(integers_at(data, 2)[:-1], minlength=len(counts))
        # Two spaces also stand between texts, as often as the slices happen to fall.
        counts[0x2020] = 0
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial = docs.select("text").mapInArrow(count_pairs, "pair bigint, count bigint")
    pairs, totals = partial.groupBy("pair").sum("count").toArrow().columns
    counts = np.ones(1 << 16)
    counts[pairs.to_numpy()] += totals.to_numpy()
    counts = counts.reshape(256, 256).T
    chances = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / 256
    return np.log2(chances).tolist()


def _findings(
    text: str,
    matches: list[tuple[str, re.Match]],
    tokens: Iterable[re.Match],
    judge: Callable[[str], list[tuple]],
) -> list[tuple]:
    findings, ruled = [], np.zeros(len(text), bool)
    for kind, match in matches:
        findings.append((kind, *match.span(), None, None))
        ruled[slice(*match.span())] = True
    for token in tokens:
        for start, end, label, bits in judge(token[0]):
            span = token.start() + start, token.start() + end
            if not ruled[slice(*span)].all():
                findings.append((LEARNED, *span, label, bits))
    return sorted(findings, key=lambda finding: finding[1])


def _credentials_in(
    token: str,
    formats: Mapping[str, Automaton],
    ordinary: list[list[float]],
    min_bits: float,
) -> list[tuple]:
    """The start, end, label and bits of ``token`` if it is a credential, else of those in it."""
    fitting = {
        label: each for label, each in formats.items() if each.min_length <= len(token)
    }
    bits, label = max(
        (each.log_likelihood(token), label) for label, each in fitting.items()
    )
    bits -= sum(
        ordinary[byte][after] for byte, after in pairwise(f" {token} ".encode())
    )
    if bits >= min_bits:
        return [(0, len(token), label, bits)]
    if _PIECE.fullmatch(token):
        return []
    found = []
    taken = np.zeros(len(token), bool)
    gaps = [(0, len(token))]
    while gaps:
        low, high = gaps.pop()
        edges = [low, high]
        for bits, start, end, label in _runs_of_pieces(
            token[low:high], fitting, ordinary
        ):
            if bits >= min_bits and not taken[low + start : low + end].any():
                taken[low + start : low + end] = True
                found.append((low + start, low + end, label, bits))
                edges += found[-1][:2]
        # A run that overlaps a better one may have hidden a shorter run that does not.
        if len(edges) > 2:
            edges.sort()
            gaps += zip(edges[::2], edges[1::2])
    return found


def _runs_of_pieces(
    token: str, formats: Mapping[str, Automaton], ordinary: list[list[float]]
) -> list[tuple]:
    """Bits, start, end and label of each format's best run up to each piece, the best first."""
    data, space = token.encode(), ord(" ")
    up_to = list(
        accumulate((ordinary[byte][after] for byte, after in pairwise(data)), initial=0)
    )
    pieces = [piece.span() for piece in _PIECE.finditer(token)]
    # Together these take off the likelihood of a run as a word of ordinary text.
    starts = {start: up_to[start] - ordinary[space][data[start]] for start, _ in pieces}
    ends = {end: -up_to[end - 1] - ordinary[data[end - 1]][space] for _, end in pieces}
    runs = (
        (*run, key)
        for key in formats
        for run in formats[key].stretches(token, starts, ends)
    )
    return sorted(runs, reverse=True)
