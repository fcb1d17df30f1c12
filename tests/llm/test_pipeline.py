"""End-to-end pipeline tests with known cases injected for each stage. The texts and the toxic word are synthetic."""

import corpus_pipeline
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tripflow.llm.tables import stored
from tripflow.sources.local import create_local_dataframe


def write_inputs(spark, data_dir, doc_rows, label_rows, item_rows) -> str:
    create_documents_df(spark, doc_rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_dataframe(spark, label_rows, "doc_id BIGINT, toxic INT").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_local_dataframe(
        spark, item_rows, "item_id BIGINT, text STRING"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    toxic_ids = set(range(100, 300, 5))
    benchmark_item = prose("item", 30)
    essay = prose("essay", 3000)
    doc_rows = [
        (doc_id, prose(doc_id, 30) + " zxqfoo" * 3 * (doc_id in toxic_ids))
        for doc_id in range(100, 300)
    ]
    doc_rows += [
        (300, essay),
        (301, essay + " postscript"),
        (302, f"{prose(1, 90)} {benchmark_item}"),
        *make_edge_case_documents(),
    ]
    data_dir = write_inputs(
        spark,
        tmp_path,
        doc_rows,
        [(n, int(n in toxic_ids)) for n in range(100, 200)],
        [(0, benchmark_item)],
    )

    docs_df, dropped_ids = create_documents_df(spark, doc_rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in to_sorted_rows(
                docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
            )
        ]
        docs_df = filtered_df
    assert dropped_ids == {
        "toxicity": sorted(toxic_ids),
        "exact_dedup": [None, 1, 4, 8],
        "simhash_near_dedup": [3, 4, 301],
        "benchmark_decontamination": [302],
    }
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "parity", "round_trip"
    )
    assert_rows_equal(
        tokens_df,
        [
            (doc_id, True, True)
            for (doc_id,) in to_sorted_rows(docs_df.select("doc_id"))
        ],
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
