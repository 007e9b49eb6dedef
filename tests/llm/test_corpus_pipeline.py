"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from clickdex.sources.scratch import materialize
from tests.llm.support import collect_multiset, random_text, with_clashing_columns
from tests.support.compare import collect_sorted_rows
from tests.support.concurrent import run_concurrently
from tests.support.tables import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def write_benchmark(data_dir, rows):
    pq.write_table(
        make_arrow_table(rows, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    texts = [
        (1, None),
        (2, ""),
        (3, "123 !"),
        (4, random_text(4, 50)),
        (5, random_text(4, 50)),
    ]
    texts += [
        (6, random_text(6, 99)),
        (7, random_text(6, 95)),
        (8, f"{random_text(8, 50)} {random_text('item', 20)}"),
    ]
    texts += [(9, random_text(9, 30_000)), (9, random_text(9, 30_000)), (None, "a")]
    rows = [(doc_id, text, None if doc_id == 6 else "en") for doc_id, text in texts]
    docs_df = source_df = with_clashing_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "score", "kept", "token_ids", "decoded"
    )
    data_dir = write_benchmark(tmp_path, [(1, random_text("item", 20))])

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        ids_by_stage.append(
            sorted(
                doc_id or 0
                for (doc_id,) in collect_multiset(docs_df, "doc_id").elements()
            )
        )
    assert ids_by_stage == [
        [0, 4, 5, 6, 7, 8, 9, 9],
        [0, 5, 6, 7, 8, 9],
        [0, 5, 6, 8, 9],
        [0, 5, 6, 9],
    ]

    token_rows = corpus_pipeline.tokenize(spark, docs_df, data_dir).collect()
    assert len(token_rows) == 4 and all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in token_rows
    )


def test_downstream_stages_handle_unfiltered_rows(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", None),
        (2, "", None),
        (None, "?", None),
        (4, random_text(4, 30_000), None),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "kept", "n_tokens"
    )
    data_dir = write_benchmark(tmp_path, [(None, None), (1, "absent")])
    *filtered_dfs, tokens_df = run_concurrently(
        lambda stage: stage[1](spark, docs_df, data_dir), corpus_pipeline.STAGES[1:]
    )

    ids_by_stage = [
        sorted(doc_id or 0 for (doc_id,) in collect_multiset(df, "doc_id").elements())
        for df in filtered_dfs
    ]
    assert ids_by_stage == [[0, 2, 4], [0, 1, 2, 2, 4], [0, 1, 2, 2, 4]]
    assert collect_sorted_rows(
        tokens_df.filter("round_trip AND n_tokens = 0").select("doc_id")
    ) == [(1,), (2,), (2,)]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_keeps_most_sample_documents_and_drops_duplicates_and_contamination(
    spark, sample_dir
):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    texts = dict(zip(docs["doc_id"], docs["text"]))
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    output_texts = {texts[row.doc_id] for row in rows if row.round_trip}
    assert 0.75 * len(texts) < len(output_texts) == len(rows) < len(set(texts.values()))
    assert not any(item in text for item in items["text"] for text in output_texts)


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, write_benchmark(tmp_path, []))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and tokens_df.isEmpty()
    )
