import re

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import rows
from wardlight.llm import queries
from wardlight.llm.quotations import format_chats, link_replies
from wardlight.sources import scratch
from wardlight.sources.scratch import materialize

NATIVE_QUERIES = [
    queries.benchmark_overlap,
    queries.texts_without_boilerplate,
    queries.quality_verdicts,
    queries.secret_spans,
]
OTHER_QUERIES = [
    queries.hidden_markov_scores,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.predicted_languages,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(40, "footer")
    question = generate_text(12, "question")
    mirrored_page = generate_text(80, "mirrored")
    corpus = [
        (site, f"{generate_text(80, site)}\n{footer}", f"s{site}") for site in range(5)
    ]
    corpus += [(10 + site, mirrored_page, f"s{site}") for site in range(5)]
    # Document 20 becomes a near-duplicate of document 0 only after document 0's footer is removed.
    corpus += [
        (20, f"{generate_text(80, 0)} more", "s0"),
        (21, f"{generate_text(80, 21)} {question}", "s1"),
        corpus[1],
        *EDGE_CASE_ROWS,
    ]
    corpus_dir, docs = write_corpus(tmp_path, [], [(1, question)]), documents(
        spark, corpus
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs, "doc_id")]

    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == [0, 1, 1, 2, 3, 4, 10, 11, 12, 13, 14, 20, 21]
    )
    assert ids_by_stage["near_dedup"] == [0, 1, 2, 3, 4, 10, 21]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["packing"]
        == [0, 1, 2, 3, 4, 10]
    )
    assert docs.where("4 * length != octet_length(token_ids)").isEmpty()


def test_pipeline_retains_most_of_sample_corpus(
    spark, small_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", small_folder, str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    packed_ids_df = (
        spark.read.parquet(str(tmp_path / "sequences"))
        .selectExpr("explode(pieces.doc_id)")
        .distinct()
    )
    assert (
        0.5
        < packed_ids_df.count()
        / spark.read.parquet(f"{small_folder}/documents.parquet").count()
        < 0.9
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(tmp_path, [])), "doc_id") == []


def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, monkeypatch
):
    intermediate_dfs = []
    write_table = scratch._write_table
    monkeypatch.setattr(
        scratch,
        "_write_table",
        lambda path, df: intermediate_dfs.append(df) or write_table(path, df),
    )
    corpus_dir = write_corpus(tmp_path, EDGE_CASE_ROWS, [(1, "twice")])
    messages_df = spark.sql(
        "SELECT * FROM VALUES (1, 1, '', 'a'), (2, 2, '', '> a') AS t(message_id, sent_at, role, text)"
    )
    result_dfs = [
        *(query(spark, corpus_dir) for query in NATIVE_QUERIES),
        format_chats(link_replies(messages_df)),
    ]
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in intermediate_dfs + result_dfs
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
