"""Wrapper induction: infer union-free regular expressions that describe all pages of a site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as its own wrapper.
Two wrappers are generalized into one by aligning their tokens. Mismatched texts become a variable
slot. A token present on only one side becomes optional, and if it repeats an adjacent sequence (a
"square" in the paper), that sequence becomes a repeated group. The same alignment matches a page
against a learned wrapper, mapping each of its texts to a slot.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple
from zlib import crc32

from leadlake.llm.markup import PROSE_TAGS, Element, Text

SLOT = "#text"
REPEAT = "+"
# Matches once per token in a serialized wrapper.
TOKEN_PATTERN = r'\["'
# Prefix of the numbered placeholder for a wide group's members, which are stored as branches.
_BRANCHES = "#branches"
# Longer sibling sequences are treated as one repeated group to bound the cost of alignment.
_MAX_SIBLINGS = 32
_MAX_SQUARE = 4
# When these tags have no class, they are distinguished by their child labels.
_GENERIC_TAGS = frozenset("div table tr td".split())


class Token(NamedTuple):
    """An element, text slot or repeated group, with statistics from the pages merged so far."""

    label: str
    children: tuple["Token", ...] = ()
    optional: bool = False
    pages: int = 1
    # Slots only: character count, link character count, and a checksum if all pages match.
    size: int = 0
    linked: int = 0
    constant: int | None = None
    # Slots only: the indices of the slot's texts in the page being matched.
    texts: tuple[int, ...] = ()

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        formats = {
            SLOT: SLOT if self.constant is None else "#fixed",
            REPEAT: f"({inner})+",
        }
        rendered = formats.get(self.label, f"<{self.label}>{inner}</>")
        return f"({rendered})?" if self.optional else rendered


def build_page_wrapper(element: Element, texts: list[str]) -> Token:
    """Build the wrapper for a single page, appending its texts to ``texts`` in document order."""
    children = []
    for child in element.children:
        if isinstance(child, Text):
            stats = len(child.value), child.linked, crc32(child.value.encode())
            children.append(Token(SLOT, (), False, 1, *stats, (len(texts),)))
            texts.append(child.value)
        else:
            children.append(build_page_wrapper(child, texts))
    if len(children) > 1:
        # Treat runs of paragraphs or same-label blocks as lists without waiting for a mismatch.
        runs = (list(run) for _, run in groupby(children, lambda token: token.label))
        children = _collapse_repeats(
            [item for run in runs for item in _collapse_if_list(run)]
        )
    return Token(element.label, tuple(children))


def generalize_wrappers(wrappers: Sequence[Token]) -> Token:
    """Merge ``wrappers`` into one that matches every page described by any of them."""
    return _merge_tokens(wrappers, sum)


def flatten_repeats(tokens: Iterable[Token]) -> list[Token]:
    """Return ``tokens`` with each repeated group replaced by its children."""
    return [
        member for t in tokens for member in (t.children if t.label == REPEAT else (t,))
    ]


def kind_of(token: Token) -> str | tuple:
    """Return a grouping key shared by tokens that could be items of the same list."""
    return (
        (token.label, _child_labels(token))
        if token.label in _GENERIC_TAGS
        else token.label
    )


def dump(wrapper: Token) -> str:
    """Serialize a full wrapper to JSON, omitting the per-page text indices."""
    return json.dumps(_serialize_token(wrapper), separators=",:")


def load(text: str) -> Token:
    """Deserialize a wrapper from the JSON produced by ``dump``."""
    return _deserialize_token(*json.loads(text))


def iter_path_hashes(token: Token, parent_hash: int = 0) -> Iterator[int]:
    """Yield the hashed label path of ``token`` and each descendant. Only equal paths can match."""
    yield (path_hash := _hash_path(token, parent_hash))
    for child in flatten_repeats(token.children):
        yield from iter_path_hashes(child, path_hash)


def split(wrapper: Token) -> dict[int, str]:
    """Split a wrapper into fragments keyed by path hash: a root, plus branches for wide groups.

    Each token is stored in exactly one fragment with its site-wide statistics. The fragments for a
    page's ``iter_path_hashes`` therefore contain every token the page can match, regardless of
    which layouts share that token.
    """
    fragments, placeholders = defaultdict(list), []

    def extract_branches(token: Token, parent_hash: int) -> Token:
        path_hash = _hash_path(token, parent_hash)
        children = tuple(extract_branches(child, path_hash) for child in token.children)
        if token.label == REPEAT and len(children) > _MAX_SIBLINGS:
            placeholders.append(f"{_BRANCHES} {len(placeholders)}")
            for position, child in enumerate(children):
                fragments[_hash_path(child, path_hash)].append(
                    (placeholders[-1], position, _serialize_token(child))
                )
            children = (Token(placeholders[-1]),)
        return token._replace(children=children)

    fragments[_hash_path(wrapper, 0)].append(
        ("", 0, _serialize_token(extract_branches(wrapper, 0)))
    )
    return {
        path: json.dumps(fragment, separators=",:")
        for path, fragment in fragments.items()
    }


def assemble_wrapper(fragments: Iterable[str]) -> Token:
    """Rebuild a split wrapper from a subset of its ``fragments``, which must include the root."""
    by_placeholder = defaultdict(list)
    for placeholder, _, serialized in sorted(
        chain.from_iterable(map(json.loads, fragments))
    ):
        by_placeholder[placeholder].append(_deserialize_token(*serialized))

    def attach_branches(token: Token) -> Token:
        children = (
            member
            for child in token.children
            for member in (*by_placeholder.get(child.label, ()), child)
        )
        return token._replace(children=tuple(map(attach_branches, children)))

    return attach_branches(by_placeholder[""][0])


def _serialize_token(token: Token) -> list:
    return [token.label, list(map(_serialize_token, token.children)), *token[2:-1]]


def _deserialize_token(label: str, children: list, *fields) -> Token:
    return Token(
        label, tuple(_deserialize_token(*child) for child in children), *fields
    )


def _hash_path(token: Token, parent_hash: int) -> int:
    return (
        parent_hash
        if token.label == REPEAT
        else crc32(f"/{token.label}".encode(), parent_hash)
    )


def _child_labels(token: Token) -> frozenset[str]:
    return frozenset(child.label for child in flatten_repeats(token.children))


def _collapse_if_list(run: list[Token]) -> list[Token]:
    label = run[0].label
    is_list = (
        label in PROSE_TAGS
        and label != "h1"
        or len(run) > 1
        and label not in _GENERIC_TAGS
    )
    return [_build_repeated_group(run, max)] if is_list else run


def _merge_tokens(tokens: Sequence[Token], agg_func: Callable) -> Token:
    """Merge matching tokens. ``agg_func`` is ``sum`` across pages and ``max`` within a page."""
    if len(tokens) == 1:
        return tokens[0]
    (
        labels,
        child_rows,
        optional_flags,
        page_counts,
        sizes,
        link_sizes,
        checksums,
        text_indices,
    ) = zip(*tokens)
    if REPEAT in labels:
        return _build_repeated_group(tokens, agg_func)
    if labels[0] == SLOT:
        is_constant = None not in checksums and (
            agg_func is max or len(set(checksums)) == 1
        )
        checksum = sum(set(checksums)) if is_constant else None
        fields = sum(sizes), sum(link_sizes), checksum, tuple(chain(*text_indices))
        return Token(SLOT, (), any(optional_flags), agg_func(page_counts), *fields)
    if (
        len(
            {
                tuple(tuple(map(kind_of, flatten_repeats([child]))) for child in row)
                for row in child_rows
            }
        )
        == 1
    ):
        children = [_merge_tokens(column, agg_func) for column in zip(*child_rows)]
    else:
        mid = len(tokens) // 2
        left = _merge_tokens(tokens[:mid], agg_func)
        right = _merge_tokens(tokens[mid:], agg_func)
        children = _merge_rows(left.children, right.children, agg_func)
    return Token(labels[0], tuple(children), any(optional_flags), agg_func(page_counts))


def _merge_rows(
    left: Sequence[Token], right: Sequence[Token], agg_func: Callable
) -> list[Token]:
    """Merge two sibling sequences.

    Wide sequences are matched by kind regardless of order, so pages from both sides are counted.
    """
    if not (_is_wide(left) or _is_wide(right)):
        aligned = _align_rows(left, right, agg_func)
        if len(aligned) <= _MAX_SIBLINGS:
            return _collapse_repeats(aligned)
    empty_group = Token(REPEAT, optional=True, pages=0)
    return [
        _build_repeated_group(
            [
                _build_repeated_group(side, max) if side else empty_group
                for side in (left, right)
            ],
            agg_func,
        )
    ]


def _is_wide(siblings: Sequence[Token]) -> bool:
    tokens = flatten_repeats(siblings)
    return len(tokens) > _MAX_SIBLINGS or any(
        token.label.startswith(_BRANCHES) for token in tokens
    )


def _align_rows(
    left: Sequence[Token], right: Sequence[Token], agg_func: Callable
) -> list[Token]:
    """Find the best order-preserving alignment of two sequences. Unmatched tokens become optional."""
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            match_score = _token_similarity(left[i], right[j]) + scores[i + 1][j + 1]
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    aligned, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        similarity = _token_similarity(left[i], right[j])
        if similarity and scores[i][j] == similarity + scores[i + 1][j + 1]:
            aligned.append(_merge_tokens([left[i], right[j]], agg_func))
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            aligned.append(left[i]._replace(optional=True))
            i += 1
        else:
            aligned.append(right[j]._replace(optional=True))
            j += 1
    return aligned + [
        token._replace(optional=True) for token in (*left[i:], *right[j:])
    ]


def _token_similarity(left: Token, right: Token) -> float:
    """Return 0 if the tokens cannot match, otherwise 1 plus up to 1 for shared child labels."""
    if REPEAT in (left.label, right.label):
        return float(_have_common_kind(left, right))
    if left.label != right.label:
        return 0.0
    left_labels = _child_labels(left)
    right_labels = _child_labels(right)
    return 1 + (len(left_labels & right_labels) + 1) / (
        len(left_labels | right_labels) + 1
    )


def _have_common_kind(left: Token, right: Token) -> bool:
    return not set(map(kind_of, flatten_repeats([left]))).isdisjoint(
        map(kind_of, flatten_repeats([right]))
    )


def _collapse_repeats(siblings: list[Token]) -> list[Token]:
    """Collapse short spans bounded by tokens of the same kind into repeated groups.

    At least one of the two bounding tokens must be optional or already a repeated group.
    """
    if len(siblings) > _MAX_SIBLINGS:
        return [_build_repeated_group(siblings, max)]

    def append_token(acc: list[Token], token: Token) -> list[Token]:
        for distance, previous in enumerate(reversed(acc[-_MAX_SQUARE:]), 1):
            is_optional_or_repeated = (
                previous.optional
                or token.optional
                or REPEAT in (previous.label, token.label)
            )
            if is_optional_or_repeated and _have_common_kind(previous, token):
                return append_token(
                    acc[:-distance],
                    _build_repeated_group([*acc[-distance:], token], max),
                )
        return [*acc, token]

    return reduce(append_token, siblings, [])


def _build_repeated_group(tokens: Sequence[Token], agg_func: Callable) -> Token:
    """Merge ``tokens`` into one repeated group. If it has multiple members, each is optional."""
    by_kind = defaultdict(list)
    for member in flatten_repeats(tokens):
        by_kind[kind_of(member)].append(member)
    members_optional = len(by_kind) > 1
    merged = tuple(
        _merge_tokens(members, agg_func)._replace(optional=members_optional)
        for members in by_kind.values()
    )
    group_optional = (any if agg_func is sum else all)(
        token.optional for token in tokens
    )
    return Token(
        REPEAT, merged, group_optional, agg_func(token.pages for token in tokens)
    )
