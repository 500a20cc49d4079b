"""Tests for the queries, checked against their reference SQL and on empty tables, and for the pipeline stages."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokehouse.llm import definitions, queries
from spokehouse.llm.__main__ import QUERIES, main
from spokehouse.llm.documents import document_key, fetch
from spokehouse.llm.tasks import workspace
from spokehouse.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_dedup, definitions.EXACT_DUPLICATE_GROUPS_SQL, id="exact"
        ),
        pytest.param(
            queries.minhash_near_dedup,
            definitions.SHINGLE_COMPONENTS_SQL,
            id="shingles",
        ),
        pytest.param(
            queries.embedding_near_dedup, definitions.COSINE_COMPONENTS_SQL, id="cosine"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data, query, statement):
    result_df = query(spark, str(data / "sf0.01"))
    expected = connect_duckdb(data / "sf0.01").sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.fixture(scope="module")
def empty_tables(spark, data, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for name in ["documents", "embeddings"]:
        queries.read_table(spark, data / "sf0.001", name).limit(0).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_cli_writes_empty_result_for_empty_input(spark, empty_tables, tmp_path, query):
    main([query.__name__, empty_tables, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_pipeline_handles_empty_input(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()


def test_each_stage_processes_previous_stage_output(spark, data, tmp_path, tokenizers):
    long_docs_sql = "SELECT doc_id, text, lang, source, n_chars FROM documents WHERE n_chars > 1500 ORDER BY doc_id"
    base_rows = connect_duckdb(data / "sf0.001").sql(long_docs_sql).fetchall()
    original = " ".join(reversed(base_rows[0][1].split()))
    injected_texts = [
        original,
        original.encode().upper().decode(),
        f"{original} more",
        "γειά σου κόσμε",
        *EDGE_CASE_TEXTS[:4],
    ]
    rows = [
        *base_rows,
        base_rows[0],
        *((1000 + n, text, None, None, None) for n, text in enumerate(injected_texts)),
    ]
    docs_df = documents(spark, rows, ", lang string, source string, n_chars bigint")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        stage_outputs.append(docs_df.collect())
    language_filtered, exact_deduped, near_deduped, mixed = stage_outputs

    retained_ids = [
        sorted(row.doc_id for row in output if row.doc_id >= 1000)
        for output in (language_filtered, exact_deduped, near_deduped)
    ]
    assert retained_ids == [[1000, 1001, 1002], [1001, 1002], [1001]]
    assert len(language_filtered) == len(base_rows) + 4
    words_before, words_after = (
        sum(len(row.text.split()) for row in output) for output in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=11)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert all(row.n_chars == len(row.text) for row in mixed)

    reference_tokenizer = Tokenizer.from_file(str(tokenizers / "byte_bpe_50k.json"))
    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(row.doc_id, tuple(row.token_ids), row.round_trips) for row in tokenized],
        [
            (row.doc_id, tuple(reference_tokenizer.encode(row.text).ids), True)
            for row in mixed
        ],
    )


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark) as persist_result:
        intermediate_df = materialize(spark.range(5))
        result_df = persist_result(intermediate_df.filter("id > 2"))
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert_same_rows(result_df, [(3,), (4,)])


def test_fetched_documents_are_shuffled_once(spark, data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = queries.read_table(spark, data / "sf0.001")
    plan = get_physical_plan(
        fetch(docs_df, materialize(docs_df.select(document_key())))
    )
    assert plan.count("Exchange") == len(["documents", "keys"])


def test_hamming_tables_contain_codes_but_not_embeddings(spark, data, written_plans):
    queries.embedding_near_dedup(spark, str(data / "sf0.001"))
    explode_nodes = [
        node
        for plan in written_plans
        for node in plan.splitlines()
        if "Generate posexplode(code" in node
    ]
    assert explode_nodes and not any("embedding" in node for node in explode_nodes)
