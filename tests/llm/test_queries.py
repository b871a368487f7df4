"""Test the built-in queries against their SQL definitions and on empty tables, and the pipeline end to end."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import generate_words
from tests.support import (
    DEFINITIONS,
    make_arrow_table,
    diff_tables,
    collect_rows,
    collect_sorted,
)
from tillbook.llm import queries
from tillbook.llm.frames import store

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")
QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.jaccard_groups,
    queries.embedding_groups,
]
STANDALONE_QUERIES = [
    queries.page_texts,
    queries.language_model_scores,
    queries.token_counts,
    queries.formatted_chats,
    queries.embedding_groups,
    queries.licence_matches,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_root, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_root}/sf0.01/{name}.parquet'"
            )
        expected = connection.sql(DEFINITIONS[query.__name__]).to_arrow_table()
    assert not diff_tables(query(spark, str(data_root / "sf0.01")).toArrow(), expected)


@pytest.mark.parametrize("query", [*STANDALONE_QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, data_root, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # Synthetic documents: 60 clean ones, plus junk, duplicates and one contaminated with synthetic benchmark text.
    clean = [(doc_id, " ".join(generate_words(doc_id, 200))) for doc_id in range(60)]
    benchmark_text = " ".join(generate_words(-99, 30))
    junk = [
        (100, "#$% " * 90),
        (101, "spam " * 90),
        (102, "@@ ## " * 90),
        (103, "eggs " * 90),
        (104, None),
        (105, ""),
    ]
    duplicates = [(200, clean[1][1]), (201, clean[2][1] + " one more"), clean[3]]
    contaminated = [(300, f"{' '.join(generate_words(300, 170))} {benchmark_text}")]
    clean.append((None, " ".join(generate_words(400, 200))))
    rows = [
        (*row, ["web", "books", None][(row[0] or 0) % 3], "mine")
        for row in clean + junk + duplicates + contaminated
    ]
    tables = {
        "documents": (rows, "doc_id long, text string, source string, score string"),
        "labels": (
            [(doc_id, 1) for doc_id in range(50)] + [(None, None)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, benchmark_text)], "item_id long, text string"),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), tmp_path / f"{name}.parquet")

    documents_df = queries.read(spark, str(tmp_path), "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        filter_stages,
        [clean + duplicates + contaminated, clean + contaminated, clean],
        strict=True,
    ):
        documents_df = store(stage(spark, documents_df, str(tmp_path)))
        assert documents_df.columns == ["doc_id", "text", "source", "score"]
        assert collect_sorted(documents_df.drop("source")) == collect_sorted(
            [(*row, "mine") for row in expected_rows]
        )
    expected_counts = {"books": 61 / 6, "web": 61 / 3, None: 61 / 2}
    assert dict(
        collect_rows(
            mix_stage(spark, documents_df, str(tmp_path)).groupBy("source").count()
        )
    ) == pytest.approx(expected_counts, abs=0.51)
