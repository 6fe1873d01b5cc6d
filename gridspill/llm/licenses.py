"""Detect licence notices in text by aligning it with templates."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from gridspill.llm.arrays import lengths_to_offsets, parent_indices
from gridspill.llm.frames import apply_text_udf, with_struct_fields
from gridspill.llm.license_templates import TEMPLATES, Template
from gridspill.llm.patience import align
from gridspill.llm.words import tokenize

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "matched_words": pa.int32(),
            "start_word": pa.int32(),
            "end_word": pa.int32(),
        }
    )
)

# Maximum notice length as a multiple of the template length, to allow for names, years and addresses.
_WINDOW_WIDTH_FACTOR = 2


class _Pattern(NamedTuple):
    """A template encoded as word ids from the vocabulary shared by all templates."""

    license: str
    words: list[int]
    required: list[int]
    min_matched: int


class _Notice(NamedTuple):
    license: str
    coverage: float
    matched_words: int
    start_word: int
    end_word: int


# A notice and the positions of its matched words.
_Match = tuple[_Notice, list[int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add all licence notices in the text as ``notices``, plus the top-ranked notice's ``license`` and ``coverage``.

    Coverage is the fraction of a template's words that patience alignment matches in order, ignoring case, punctuation
    and layout. Every window containing enough of a template's words is aligned, so all occurrences are found regardless
    of position. Notices are ranked by matched words, then coverage, position and licence. A notice is dropped if
    higher-ranked notices cover most of its span, or if tighter matches account for all its matched words.
    ``start_word`` is zero-based and ``end_word`` is exclusive. A text with no notice, including a null or empty text,
    gets a null ``license`` and a ``coverage`` of 0.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scan = partial(_scan, *_compile_templates(templates, min_coverage))
    scanned = with_struct_fields(
        docs,
        struct(
            apply_text_udf(scan, from_arrow_type(_NOTICES_TYPE).simpleString()).alias(
                "notices"
            )
        ),
    )
    best = get("notices", 0)
    return scanned.withColumns(
        {"license": best["license"], "coverage": coalesce(best["coverage"], lit(0.0))}
    )


def _compile_templates(
    templates: Sequence[Template], min_coverage: float
) -> tuple[pa.Array, list[_Pattern]]:
    tokens = tokenize(
        pa.array([text for template in templates for text in template[1:]], pa.string())
    )
    codes = [tokens.codes[start:end].tolist() for start, end in pairwise(tokens.bounds)]
    patterns = [
        _Pattern(
            template.license, words, required, ceil(round(min_coverage * len(words), 9))
        )
        for template, words, required in zip(
            templates, codes[::2], codes[1::2], strict=True
        )
    ]
    if not all(
        pattern.words and set(pattern.required) <= set(pattern.words)
        for pattern in patterns
    ):
        raise ValueError("every template needs words, among them all that it requires")
    return tokens.vocabulary, patterns


def _scan(vocabulary: pa.Array, patterns: list[_Pattern], texts: pa.Array) -> pa.Array:
    tokens = tokenize(texts)
    words = (
        pc.index_in(tokens.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[tokens.codes]
    )
    known_words = words[words >= 0]
    text_indices = parent_indices(tokens.bounds)[words >= 0]
    matches_by_text = [[] for _ in texts]
    for pattern in patterns:
        for i in _find_candidate_texts(
            pattern, known_words, text_indices, len(vocabulary)
        ):
            matches_by_text[i] += _match_template(
                pattern, words[tokens.bounds[i] : tokens.bounds[i + 1]]
            )
    return pa.array(
        [
            _deduplicate_notices(_drop_spliced_matches(matches))
            for matches in matches_by_text
        ],
        _NOTICES_TYPE,
    )


def _find_candidate_texts(
    pattern: _Pattern, words: np.ndarray, text_indices: np.ndarray, vocab_size: int
) -> list[int]:
    """Return the indices of texts that contain all required words and enough template words, in any order.

    This bag-of-words overlap is an upper bound on the number of words an alignment can match.
    """
    template_counts = np.bincount(pattern.words, minlength=vocab_size)
    in_template = template_counts[words] > 0
    pairs, counts = np.unique(
        text_indices[in_template] * vocab_size + words[in_template], return_counts=True
    )
    texts, codes = np.divmod(pairs, vocab_size)
    has_min_overlap = (
        np.bincount(texts, np.minimum(counts, template_counts[codes]))
        >= pattern.min_matched
    )
    has_required = np.bincount(texts, np.isin(codes, pattern.required)) == len(
        set(pattern.required)
    )
    return np.flatnonzero(has_min_overlap & has_required).tolist()


def _match_template(pattern: _Pattern, words: np.ndarray) -> Iterator[_Match]:
    """Yield non-overlapping alignments of a template, ordered by most matched words, then shortest span.

    Each window with enough template words enters a priority queue at its best possible rank, and is requeued at its
    actual rank once aligned. If a better alignment claims some of its words, the rest of the window is realigned.
    """
    width = _WINDOW_WIDTH_FACTOR * len(pattern.words)
    upper_bounds = _window_overlaps(pattern, words, width)
    candidates = np.flatnonzero(upper_bounds >= pattern.min_matched)
    cumulative_hits = lengths_to_offsets(np.isin(words, pattern.words))
    claimed = bytearray(len(words))
    queue = [
        (-bound, bound, last, [])
        for last, bound in zip(candidates.tolist(), upper_bounds[candidates].tolist())
    ]
    heapify(queue)
    while queue:
        *_, last, matched = heappop(queue)
        if matched and claimed.find(1, start := matched[0], end := matched[-1] + 1) < 0:
            claimed[start:end] = b"\1" * (end - start)
            yield _Notice(
                pattern.license,
                len(matched) / len(pattern.words),
                len(matched),
                start,
                end,
            ), matched
        first, end = max(last + 1 - width, 0), min(last + 1, len(words))
        # Words before a claimed span are handled by the windows that end there.
        first = max(first, claimed.rfind(1, first, end) + 1)
        if cumulative_hits[end] - cumulative_hits[first] >= pattern.min_matched:
            window = words[first:end].tolist()
            subsequence = [window[pos] for pos, _ in align(window, pattern.words)]
            if len(subsequence) >= pattern.min_matched and set(pattern.required) <= set(
                subsequence
            ):
                matched = [
                    first + pos
                    for pos in _tightest_match_positions(window, subsequence)
                ]
                heappush(
                    queue, (-len(matched), matched[-1] + 1 - matched[0], last, matched)
                )


def _tightest_match_positions(window: list[int], subsequence: list[int]) -> list[int]:
    """Return the positions of ``subsequence`` in ``window``, choosing the earliest end and then the latest start.

    This keeps the match from extending into adjacent notices.
    """
    end, positions = 0, []
    for word in subsequence:
        end = window.index(word, end) + 1
    for pos in reversed(range(end)):
        if (
            len(positions) < len(subsequence)
            and window[pos] == subsequence[-1 - len(positions)]
        ):
            positions.append(pos)
    return positions[::-1]


def _window_overlaps(pattern: _Pattern, words: np.ndarray, width: int) -> np.ndarray:
    """Count the multiset overlap between the template and the ``width``-word window ending at each position."""
    deltas = np.zeros(len(words) + width, np.int64)
    for word, frequency in Counter(pattern.words).items():
        starts = np.flatnonzero(words == word)
        # An occurrence counts until it leaves the window or later occurrences reach the word's template frequency.
        ends = starts + width
        ends[:-frequency] = np.minimum(ends[:-frequency], starts[frequency:])
        deltas[starts] += 1
        np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas)


def _drop_spliced_matches(matches: list[_Match]) -> list[_Notice]:
    """Return the notices with at least one matched word that no tighter match covers.

    This prevents false positives such as adjacent CC BY-NC and CC BY-SA notices matching CC BY-NC-SA.
    """

    def count_insertions(match: _Match) -> int:
        return match[0].end_word - match[0].start_word - match[0].matched_words

    covered, valid_notices = set(), []
    for _, group in groupby(sorted(matches, key=count_insertions), count_insertions):
        valid_matches = [
            (notice, positions)
            for notice, positions in group
            if not covered.issuperset(positions)
        ]
        valid_notices += [notice for notice, _ in valid_matches]
        covered.update(pos for _, positions in valid_matches for pos in positions)
    return valid_notices


def _deduplicate_notices(notices: list[_Notice]) -> list[_Notice]:
    claimed, deduplicated = set(), []
    for notice in sorted(
        notices, key=lambda n: (-n.matched_words, -n.coverage, n.start_word, n.license)
    ):
        span = range(notice.start_word, notice.end_word)
        if 2 * len(claimed.intersection(span)) <= len(span):
            claimed.update(span)
            deduplicated.append(notice)
    return deduplicated
