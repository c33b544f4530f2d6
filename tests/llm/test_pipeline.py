"""End-to-end tests for the corpus pipeline stages. The corpus and its PII are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from ratecraft.llm import inputs
from ratecraft.runtime import materialize
from tests.llm import made_up

CARD = "4111111111111111"
LOW_QUALITY_IDS = range(100, 300, 5)
DUPLICATE_TO_ORIGINAL_ID = {500: 101, 501: 101, 502: 102}


def write_tables(frame, data_dir, rows):
    docs = frame(made_up.DOCUMENTS_SCHEMA, rows).withColumns(
        {
            "lang": lit("xx"),
            "source": expr(
                "element_at(array('a', 'b', 'c', NULL), int(pmod(doc_id, 4)) + 1)"
            ),
            "n_chars": length("text").cast("bigint"),
        }
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_IDS), 0) for doc_id in range(100, 240)
    ]
    frame("doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, frame, tmp_path_factory):
    """Return the input rows followed by the output rows of each stage."""
    rng = Random(10)
    texts = {
        doc_id: (made_up.junk if doc_id in LOW_QUALITY_IDS else made_up.prose)(
            rng, rng.randint(80, 200)
        )
        for doc_id in range(100, 300)
    }
    texts |= {
        doc_id: texts[original_id] + " too" * (doc_id % 2)
        for doc_id, original_id in DUPLICATE_TO_ORIGINAL_ID.items()
    }
    texts[104] += f" {CARD}"
    rows = [*texts.items(), *made_up.make_edge_case_documents()]
    data_dir = write_tables(frame, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [
        made_up.with_conflicting_columns(
            inputs.read_table(spark, data_dir, "documents")
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_regular_doc_ids(rows):
    return sorted(row.doc_id for row in rows if 100 <= (row.doc_id or 0) < 1000)


def test_filters_low_quality_documents_then_deduplicates(outputs):
    clean_ids = [doc_id for doc_id in range(100, 300) if doc_id not in LOW_QUALITY_IDS]
    assert get_regular_doc_ids(outputs[1]) == [*clean_ids, *DUPLICATE_TO_ORIGINAL_ID]
    assert get_regular_doc_ids(outputs[2]) == clean_ids
    assert max(Counter(row.text for row in outputs[2] if row.text).values()) == 1


def test_quality_filter_keeps_clean_text_much_longer_than_training_texts(outputs):
    assert 2**62 in {row.doc_id for row in outputs[1]}


def test_redaction_changes_only_rows_with_pii(outputs):
    (redacted,) = set(outputs[3]) - set(outputs[2])
    assert redacted.doc_id == 104 and CARD not in redacted.text
    assert len(redacted.text) == redacted.n_chars and len(outputs[3]) == len(outputs[2])


def test_mixing_upsamples_only_small_sources(outputs):
    copy_counts = Counter(outputs[4])
    assert copy_counts.keys() <= set(outputs[3])
    assert {copy_counts[row] for row in outputs[3] if row.source != "a"} == {3}
    assert max(copy_counts[row] for row in outputs[3] if row.source == "a") == 1


def test_every_mixed_row_is_encoded(outputs):
    assert Counter(row.doc_id for row in outputs[5]) == Counter(
        row.doc_id for row in outputs[4]
    )
    assert all(row.round_trip for row in outputs[5])


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(frame, tmp_path, [])).collect() == []
