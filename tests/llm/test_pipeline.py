from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, run
from tests.comparing import assert_rows
from tests.llm.rows import (
    DOCUMENTS_SCHEMA,
    generate_text,
    save,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import read_table
from tillhouse.session import store


def test_each_stage_drops_only_targeted_rows(spark, tmp_path):
    # The insults are synthetic test data.
    clean = [(n, generate_text(n, 80)) for n in range(100)]
    toxic = [
        (n, f"{generate_text(n, 40)} worthless idiot {generate_text(-n, 40)}")
        for n in range(100, 140)
    ]
    non_alpha = [(200, None), (201, ""), (202, "12 345")]
    exact_dups = [(-1, clean[0][1].upper()), clean[1], (None, generate_text(999, 80))]
    near_dups = [(300, clean[2][1] + " kalo")]
    rows = [
        (*row, "en" if row[0] != 5 else None, None, None)
        for row in clean + toxic + non_alpha + exact_dups + near_dups
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n >= 100)) for n in range(30, 130)], "doc_id long, toxic int"
    )
    input_dir = save(labels_df, tmp_path, "labels")
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))

    expected_by_stage = [
        clean + non_alpha + exact_dups + near_dups,
        clean + exact_dups + near_dups,
        clean + near_dups,
        clean,
    ]
    for (_, stage), expected in zip(STAGES, expected_by_stage):
        filtered_df = store(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows(
            filtered_df.select("doc_id", "text", "kept"),
            [(*row, "in the way") for row in expected],
        )
        docs_df = filtered_df
    assert_rows(
        STAGES[-1][1](spark, docs_df, input_dir).select("doc_id", "piece"),
        [(n, 0) for n, _ in clean],
    )


def test_dedup_stages_handle_edge_case_rows(spark, odd_dir):
    docs_df = read_table(spark, odd_dir, "documents")
    common_ids = [3, 6, 7, 8, 9, 10, -(2**63), 2**63 - 1]
    for stage, retained_ids in (
        (drop_exact_copies, [2, 5]),
        (drop_near_copies, [1, 2, 4]),
    ):
        assert_rows(
            stage(spark, docs_df, odd_dir).select("doc_id"),
            [(doc_id,) for doc_id in retained_ids + common_ids],
        )


def test_empty_corpus_returns_no_chunks(spark, empty_dir):
    assert run(spark, empty_dir).collect() == []
