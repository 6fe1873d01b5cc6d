"""Integration tests for the corpus jobs and pipeline, using the sample tables and default settings."""

import os
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from gridspill.cli import discover_jobs
from gridspill.llm import queries
from gridspill.llm.frames import read_table
from gridspill.llm.statements import UNIGRAM_BASELINE_SQL, VERBATIM_LEAKS_SQL
from gridspill.session import materialize
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_simhash import compute_reference_fingerprint


@pytest.fixture(scope="module")
def database(medium_feeds):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{medium_feeds}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def known(database) -> pd.DataFrame:
    """Return each document's ground truth: its labels (if any), the CRC-32 of its ID and a benchmark contamination flag."""
    labelled_docs = (
        database.sql("SELECT * FROM documents LEFT JOIN labels USING (doc_id)")
        .df()
        .set_index("doc_id")
    )
    contaminated_ids = database.sql(VERBATIM_LEAKS_SQL).df().doc_id
    return labelled_docs.assign(
        crc=[zlib.crc32(str(i).encode()) for i in labelled_docs.index],
        leaks=labelled_docs.index.isin(contaminated_ids),
    )


@pytest.fixture(scope="module")
def models(spark, medium_feeds) -> dict:
    return {
        name: getattr(queries, name)(spark, medium_feeds)
        for name in ("quality_model", "toxicity_model")
    }


@pytest.fixture
def trained_once(models, monkeypatch):
    for module in (queries, corpus_pipeline):
        for name, model in models.items():
            monkeypatch.setattr(module, name, lambda *_, model=model: model)


def join_ground_truth(ground_truth: pd.DataFrame, result_df) -> pd.DataFrame:
    result_pdf = result_df.toArrow().to_pandas().set_index("doc_id")
    assert sorted(result_pdf.index) == sorted(ground_truth.index)
    return result_pdf.join(ground_truth)


def test_katz_scores_include_and_outperform_baseline_on_both_splits(
    spark, medium_feeds, database, known
):
    database.register(
        "held_out_ids", known[known.crc % 10 == 0].reset_index()[["doc_id"]]
    )
    scores = materialize(queries.katz_scores(spark, medium_feeds))
    assert_rows_equal(
        scores.drop("score", "perplexity"),
        database.sql(UNIGRAM_BASELINE_SQL).fetchall(),
    )
    totals = (
        join_ground_truth(known, scores)
        .groupby("held_out")[["score", "base_score"]]
        .sum()
    )
    assert (totals.score > totals.base_score).all()


def test_shards_are_balanced_with_correct_text_sizes_and_checksums(
    spark, medium_feeds, known
):
    result_pdf = join_ground_truth(
        known, queries.byte_balanced_shards(spark, medium_feeds)
    )
    assert (
        result_pdf["size"] == result_pdf.text.str.encode("utf-8").map(len) + 1
    ).all()
    assert (
        result_pdf.text_crc32 == result_pdf.text.str.encode("utf-8").map(zlib.crc32)
    ).all()
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.03 * shard_sizes.min()
    )


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, medium_feeds, known):
    result_pdf = join_ground_truth(
        known, queries.simhash_duplicates(spark, medium_feeds)
    )
    assert list(result_pdf.fingerprint) == [
        f"{compute_reference_fingerprint(text) % 2**64:016x}"
        for text in result_pdf.text
    ]


def test_contamination_flags_match_verbatim_benchmark_leaks(spark, medium_feeds, known):
    result_pdf = join_ground_truth(
        known, queries.benchmark_contamination(spark, medium_feeds)
    )
    assert (
        result_pdf.leaks.any() and (result_pdf.contaminated == result_pdf.leaks).all()
    )


def test_license_detection_matches_presence_of_notice(spark, medium_feeds, known):
    result_pdf = join_ground_truth(known, queries.license_notices(spark, medium_feeds))
    assert (
        result_pdf.license.notna()
        == result_pdf.text.str.contains("icensed under|Released under|rights reserved")
    ).all()


def test_classifiers_are_accurate_on_held_out_labels(
    spark, medium_feeds, known, trained_once
):
    quality = join_ground_truth(known, queries.quality_scores(spark, medium_feeds))
    toxicity = join_ground_truth(known, queries.toxicity_scores(spark, medium_feeds))
    assert (quality.held_out == (quality.crc % 4 == 2)).all() and (
        quality.predicted == (quality.score >= 0.7)
    ).all()
    assert (quality.predicted == quality.quality)[
        quality.held_out & quality.quality.notna()
    ].mean() > 0.97
    assert (toxicity.flagged == toxicity.toxic)[
        toxicity.held_out & toxicity.toxic.notna()
    ].mean() > 0.92


def test_each_stage_drops_targeted_rows_and_preserves_clean_rows(
    spark, medium_feeds, known, trained_once
):
    sample = read_table(spark, medium_feeds, "documents")
    docs = with_conflicting_columns(
        sample.unionByName(
            make_documents_df(spark, EDGE_CASE_ROWS), allowMissingColumns=True
        ),
        "score",
        "flagged",
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, medium_feeds))
        assert docs.dtypes == input_docs.dtypes and set(collect_rows(docs)) < set(
            collect_rows(input_docs)
        )
        stage_outputs.append(
            known[known.index.isin([doc_id for doc_id, *_ in collect_rows(docs)])]
        )

    high_quality, non_toxic, deduplicated, decontaminated = stage_outputs
    assert (high_quality.quality == 0).sum() <= 1
    assert (non_toxic.toxic == 1).sum() < 0.2 * (high_quality.toxic == 1).sum()
    assert deduplicated.text.is_unique and not decontaminated.leaks.any()
    expected_retained = known[(known.quality == 1) & (known.toxic == 0) & ~known.leaks]
    assert expected_retained.text.isin(decontaminated.text).mean() > 0.97

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, medium_feeds)
    assert_rows_equal(
        encoded_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, *_ in collect_rows(docs)],
    )


def test_pipeline_handles_empty_corpus(spark, medium_feeds, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, medium_feeds, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_runs_job_without_package_installed_on_executors(small_feeds, tmp_path):
    assert len(discover_jobs([queries])) == 10
    root = str(Path(corpus_pipeline.__file__).parent)
    launch_script = f"import runpy, sys; sys.path.append({root!r}); runpy.run_module('gridspill.llm', run_name='__main__')"
    options = [
        "unigram_token_counts",
        "--local",
        "1",
        "--data-dir",
        small_feeds,
        "--result",
        "counts",
    ]
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", launch_script, *options],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
    assert (pd.read_parquet(tmp_path / "counts").n_tokens > 0).all()
