import pytest

import corpus_pipeline
from scoreloom.runtime.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    random_text,
    apply_random_edits,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Alphabets for synthetic languages.
ALPHABETS = {"aa": "abcdef", "kk": "klmnop", "uu": "uvwxyz"}


def write_tables(spark, data_dir, rows, labels):
    document_rows = [
        (doc_id, text, lang, None, text and len(text)) for doc_id, text, lang in rows
    ]
    create_documents_df(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_cleans_documents_and_preserves_schema(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(doc_id, 200, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(list(ALPHABETS) * 30)
    ]
    spam_rows = [
        (doc_id, "!! ".join(random_words(doc_id, 3, "abcdef") * 40).upper(), "aa")
        for doc_id in range(100, 140)
    ]
    first_doc_words = clean_rows[0][1].split()
    edge_case_rows = [
        (200, None, "aa"),
        (201, "1234 !!", None),
        (
            202,
            " ".join(random_text(7, 70, alphabet) for alphabet in ALPHABETS.values()),
            None,
        ),
        (203, apply_random_edits(first_doc_words, 2, 1), "aa"),
        (
            204,
            f"{random_text(500, 120, 'abcdef')} {' '.join(first_doc_words[-80:])}",
            None,
        ),
        (None, random_text(501, 200, "abcdef"), "aa"),
        clean_rows[5],
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, *_ in clean_rows + spam_rows]
    data_dir = write_tables(
        spark, tmp_path, clean_rows + spam_rows + edge_case_rows, labels
    )

    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name], docs_df = {
            doc_id
            for (doc_id,) in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        }, output_df
    assert list(dropped_ids_by_stage.values()) == [
        {200, 201, 202},
        set(range(100, 140)),
        {5, 203},
        set(),
    ]
    (trimmed_row,) = docs_df.where("doc_id = 204").collect()
    assert 120 <= len(trimmed_row.text.split()) <= 131 and trimmed_row.n_chars == len(
        trimmed_row.text
    )
    packed_rows = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs_df, data_dir
    ).collect()
    assert {row.doc_id for row in packed_rows} == {*range(90), 204, None}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", None)]], ids=["no rows", "no words"]
)
def test_pipeline_runs_without_training_data(spark, tmp_path, rows):
    data_dir = write_tables(
        spark,
        tmp_path,
        [(doc_id, text or None, lang) for doc_id, text, lang in rows],
        [],
    )
    assert [row.length for row in corpus_pipeline.run(spark, data_dir).collect()] == [
        1
    ] * len(rows)
