"""Test the corpus pipeline on documents with known defects. The texts and credential are fake."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sessionscore.sources.recorded import table_path
from tests.compare import collect_records, rows
from tests.llm import made_up

CLEAN_DOCS = made_up.assign_doc_ids(
    made_up.generate_text(seed, 150) for seed in range(100, 200)
)
PASSAGE = " ".join(map(str, range(1_000, 1_060)))


def create_documents_df(spark, docs):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.lit(0).cast("long"),
    }
    return made_up.table(spark, docs).withColumns(metadata_columns)


def write_tables(spark, data_dir, docs):
    docs_df = spark.createDataFrame(
        [(*row, None, "web", 0) for row in docs],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))
    spark.range(50).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        table_path(data_dir, "labels")
    )


def test_packed_token_ids_reflect_every_stage(spark, folder, library_ids):
    first_text, second_text, third_text = (
        made_up.generate_text(seed, 900) for seed in (1, 2, 3)
    )
    dirty_docs = {
        200: "too short",
        **{
            201 + n: made_up.generate_text(n, 200).replace(" ", "### ")
            for n in range(8)
        },
        210: CLEAN_DOCS[0][1],
        211: f"{first_text}a{PASSAGE}b",
        212: f"{first_text}a{PASSAGE}b".replace(" ", "  "),
        213: f"c{PASSAGE}d{second_text}",
        214: f"{third_text} password = correct-horse-battery",
    }
    write_tables(spark, folder, CLEAN_DOCS + list(dirty_docs.items()))
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(
        collect_records(corpus_pipeline.run(spark, folder)),
        key=lambda piece: piece["start"],
    ):
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected_texts = dict(CLEAN_DOCS) | {
        211: f"{first_text}ab",
        213: f"cd{second_text}",
        214: f"{third_text} password = [SECRET]",
    }
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("stage", "odd_rows_left"), [(0, 7), (1, 11), (2, 15), (3, 15)]
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, stage, odd_rows_left):
    write_tables(spark, folder, [])
    _, run_stage = corpus_pipeline.STAGES[stage]
    for docs, expected_count in ((made_up.edge_case_docs(), odd_rows_left), ([], 0)):
        result_df = run_stage(spark, create_documents_df(spark, docs), folder)
        assert (
            result_df.schema.simpleString()
            == spark.read.parquet(table_path(folder, "documents")).schema.simpleString()
        )
        assert rows(result_df, "lang", "source") == [(None, "web")] * expected_count


def test_empty_corpus_produces_no_sequences(spark, folder):
    write_tables(spark, folder, [])
    assert not collect_records(corpus_pipeline.run(spark, folder))
