import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridspill.llm.license_templates import TEMPLATES, Template
from gridspill.llm.licenses import scan_licenses
from gridspill.llm.patience import align, longest_increasing_subsequence
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(5)

# Repeat common template words throughout the filler so that none of them is unique in the text.
FILLER = " ".join(
    f"{generate_text(RNG, 25)} {word}"
    for word in "under the license version of the mit all rights".split() * 9
)


def is_increasing(values) -> bool:
    return all(a < b for a, b in pairwise(values))


@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(permutation):
    subsequence = longest_increasing_subsequence(list(enumerate(permutation)))
    assert all(map(is_increasing, zip(*subsequence, strict=True)))
    assert not any(map(is_increasing, combinations(permutation, len(subsequence) + 1)))


@given(st.text("abcdefg", max_size=14), st.text("abcdefg", max_size=14))
def test_alignment_is_common_subsequence_and_identical_inputs_align_fully(
    text, template
):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs) and all(
        map(is_increasing, zip(*pairs, strict=True))
    )
    assert len(align(template, template)) == len(template)


def test_aligns_repeated_word_when_unique_between_anchors():
    text = "x the cat x on x the x mat the".split()
    template = "the cat on the mat".split()
    assert align(text, template) == [(1, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_distinguishes_similar_templates_in_long_text(spark):
    rows = [
        (i, f"{FILLER}\n{template.text.upper()}\n{FILLER}")
        for i, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "notices.license", "coverage"
    )
    assert_rows_equal(
        result_df,
        [(i, [template.license], 1.0) for i, template in enumerate(TEMPLATES)],
    )


def test_coverage_counts_template_words_matched_in_order(spark):
    template = Template(
        "Made-Up", "one two three four five six seven eight nine ten", "five"
    )
    rows = [
        (1, "so one two three four, (c) 2020 Someone, five six seven eight nine ten"),
        (2, "one two four five six seven nine ten"),
        (3, "one two four five six nine ten"),
        (4, "six seven eight nine ten one two three four five"),
        (5, "one two three four six seven eight nine ten"),
        (6, f"{template.text} " * 50),
    ]
    notices_by_doc = dict(
        scan_licenses(make_documents_df(spark, rows), [template])
        .select("doc_id", "notices")
        .collect()
    )
    assert notices_by_doc == {
        1: [("Made-Up", 1.0, 10, 1, 14)],
        2: [("Made-Up", 0.8, 8, 0, 8)],
        3: [],
        4: [],
        5: [],
        6: [("Made-Up", 1.0, 10, start, start + 10) for start in range(0, 500, 10)],
    }


def test_lists_all_nearby_similar_and_repeated_notices(spark):
    # Synthetic license notices.
    rows = [
        (1, "Licensed under CC BY-NC 4.0. Code licensed under CC BY 4.0."),
        (2, "Licensed under CC BY-NC 4.0. Code licensed under CC BY-SA 4.0."),
        (3, "Code under the MIT License, fonts under the MIT License."),
    ]
    assert dict(
        scan_licenses(make_documents_df(spark, rows))
        .select("doc_id", "notices")
        .collect()
    ) == {
        1: [("CC-BY-NC-4.0", 1.0, 6, 1, 7), ("CC-BY-4.0", 1.0, 5, 9, 14)],
        2: [("CC-BY-NC-4.0", 1.0, 6, 1, 7), ("CC-BY-SA-4.0", 1.0, 6, 9, 15)],
        3: [("MIT", 1.0, 4, 1, 5), ("MIT", 1.0, 4, 6, 10)],
    }


def test_ranks_best_license_first_even_at_end_of_long_text(spark):
    text = f"All rights reserved. {generate_text(RNG, 200_000)} Released under the MIT License."
    result_df = scan_licenses(make_documents_df(spark, [(1, text)])).select(
        "license", "notices.license"
    )
    assert collect_rows(result_df) == [
        ("MIT", ["MIT", "LicenseRef-All-Rights-Reserved"])
    ]


def test_edge_cases_and_scattered_words_match_no_license(spark):
    rows = [*EDGE_CASE_ROWS, (1, FILLER), (2, "Released under the Made-Up License.")]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows), "license", "notices")
    )
    expected = [(doc_id, None, 0.0, [], "clash") for doc_id, _ in rows]
    assert_rows_equal(
        result_df.select("doc_id", "license", "coverage", "notices", "`a.b`"), expected
    )
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_detects_notice_despite_invalid_utf8(spark):
    # Intentionally malformed UTF-8.
    docs = spark.range(1).select(
        lit(b"\xff\xc3 All rights\xe2reserved").cast("string").alias("text")
    )
    assert collect_rows(scan_licenses(docs).select("coverage")) == [(1.0,)]


def test_rejects_template_missing_its_required_words(spark):
    with pytest.raises(ValueError, match="requires"):
        scan_licenses(
            make_documents_df(spark, []), [Template("Made-Up", "some words", "others")]
        )
