"""Integration tests for the built-in corpus jobs on the test dataset."""

import os
import re
import zlib
from html import unescape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratecraft.llm import queries
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_parquet_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet")


def test_near_duplicate_groups_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.register("documents", read_parquet_table(folder, "documents"))
        expected = pa.table(connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL))
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


@pytest.mark.parametrize(
    ("job", "kind", "folds", "line", "accuracy"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.5, 0.98),
        (queries.toxicity_scores, "toxic", (4, 2), 0.3, 0.9),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, folder, tmp_path, job, kind, folds, line, accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds[0] == folds[1]

    labels = {
        row["doc_id"]: row[kind]
        for row in read_parquet_table(folder, "labels").to_pylist()
    }
    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), kind: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        docs := read_parquet_table(folder, "documents"), tmp_path / "documents.parquet"
    )
    scored = job(spark, str(tmp_path)).collect()
    assert len(scored) == docs.num_rows
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert all(row.predicted == (row.score >= line) for row in scored)
    test_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in test_rows
    ) >= accuracy * len(test_rows)


def test_source_mix_is_within_half_a_document_of_each_target(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas()
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert (mix["taken"] <= 3 * mix["size"]).all()


@pytest.mark.parametrize(
    ("job", "source", "holds"),
    [
        (queries.piece_tokens, "documents", "round_trip AND parity IS NOT FALSE"),
        (
            queries.pseudonymized_documents,
            "documents",
            r"NOT text RLIKE '@\\S*example'",
        ),
        (queries.page_texts, "pages", "n_chars = length(text) AND n_chars > 0"),
        (queries.rule_verdicts, "documents", "NOT (kept AND base_failed)"),
    ],
)
def test_row_level_jobs_return_one_valid_row_per_input(
    spark, folder, job, source, holds
):
    assert (
        job(spark, folder).where(holds).count()
        == read_parquet_table(folder, source).num_rows
    )


def test_chat_perspectives_has_one_row_per_speaker(spark, folder):
    turns = read_parquet_table(folder, "conversations").to_pylist()
    speakers = {
        (turn["conv_id"], turn["role"]) for turn in turns if turn["role"] != "system"
    }
    perspectives_df = queries.chat_perspectives(spark, folder).select(
        "conv_id", "speaker"
    )
    assert sorted(perspectives_df.collect()) == sorted(speakers)


def test_ablation_counts_match_rule_verdicts(spark, folder):
    n_kept = queries.rule_verdicts(spark, folder).where("kept").count()
    rules = queries.rule_ablations(spark, folder).where("in_policy").collect()
    assert rules and all(
        rule.n_kept_with == n_kept <= rule.n_kept_without for rule in rules
    )


def test_page_texts_extracts_full_articles(spark, folder):
    def extract_article_text(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[
            1
        ].replace("<br>", " ")
        blocks = (
            unescape(re.sub("<[^>]*>", "", b))
            for b in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (b" ".join(b.encode().split()).decode() for b in blocks))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_parquet_table(folder, "pages").to_pylist()
    }
    assert (
        dict(queries.page_texts(spark, folder).select("page_id", "text").collect())
        == expected
    )
