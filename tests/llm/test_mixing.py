import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_rows, collect_sorted
from tillbook.llm import mixing

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, words long"


def make_sized_rows() -> list[tuple]:
    rng = random.Random(0)
    counts = {"B": 300, "a": 100, "b": 3, "é": 60, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *[(900, "B", 70)] * 200,
        (None, "a", 30),
        (901, "a", None),
        (902, "c", 0),
    ]


def test_exponentially_tilted_rates_and_rounded_copies_meet_targets(spark, as_if_large):
    rows = make_sized_rows()
    documents_df = make_df(spark, rows, SIZED_DOCUMENTS_SCHEMA).selectExpr(
        "*", "'mine' AS rows", "'old' AS rate"
    )
    mixed_pdf = (
        mixing.mix(documents_df, col("words"), (1, 2, 3))
        .toArrow()
        .to_pandas()
        .fillna({"source": "null"})
    )
    assert len(mixed_pdf) == len(rows) and set(mixed_pdf["rows"]) == {"mine"}
    sizes = mixed_pdf.groupby("source")["size"].sum()
    # The three small sources' weighted targets exceed the 3x upsampling cap. B and a split the remaining budget 1:2.
    capped_targets = 3 * sizes[["b", "c", "é", "null"]]
    unit_share = (sizes.sum() - capped_targets.sum()) / 3
    targets = {"B": unit_share, "a": 2 * unit_share, **capped_targets}
    for source, group in mixed_pdf.groupby("source"):
        assert np.allclose(group["target"], targets[source]) and set(
            group["source_size"]
        ) == {sizes[source]}
        assert (group["rate"] * group["size"]).sum() == pytest.approx(
            targets[source], rel=1e-6
        )
        assert (
            abs(group["taken"].sum() - targets[source])
            <= group["size"].max() / 2 + 0.01
        )
        assert (
            group["copies"]
            .between(np.floor(group["rate"]), np.ceil(group["rate"]))
            .all()
            and group["rate"].max() <= 3
        )
        unclipped = group[group["rate"].between(1e-9, 2.999)]
        assert (
            unclipped.empty
            or np.ptp(np.log(unclipped["rate"]) / unclipped["size"]) < 1e-12
        )


def test_mix_with_explicit_weights_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, "ab"[doc_id % 2], 10 * (1 + doc_id // 2 % 2)) for doc_id in range(40)
    ] + [(99, "unlisted", 600)]
    weights_df = make_df(
        spark, [("a", 1.0), ("b", 3.0), ("absent", 9.0)], "source string, weight double"
    )
    baseline_df, repartitioned_df = (
        mixing.mix(
            documents_df, col("words"), weights_df, budget_share=0.5, per_token=True
        )
        for documents_df in (
            make_df(spark, rows, SIZED_DOCUMENTS_SCHEMA),
            make_df(spark, rows[::-1], SIZED_DOCUMENTS_SCHEMA).repartition(5),
        )
    )
    assert collect_sorted(baseline_df.select("doc_id", "copies")) == collect_sorted(
        repartitioned_df.select("doc_id", "copies")
    )
    for source, rate in collect_rows(baseline_df.select("source", "rate")):
        assert math.isclose(rate, {"a": 0.5, "b": 1.5, "unlisted": 0}[source])
    assert dict(
        collect_rows(mixing.repeat(baseline_df).groupBy("source").sum("words"))
    ) == {"a": 150, "b": 450}


@pytest.mark.parametrize("doc_id", ["id", "CAST(NULL AS long)"])
def test_rounding_is_exact_when_many_rows_share_source_and_size(spark, doc_id):
    skewed_df = spark.range(250_000).selectExpr(
        f"{doc_id} AS doc_id", "'web' AS source", "string(id % 2) AS text"
    )
    mixed_df = mixing.mix(skewed_df, lit(1), (1,), budget_share=1.3)
    assert dict(collect_rows(mixed_df.groupBy("copies").count())) == {
        1: 175_000,
        2: 75_000,
    }


def test_texts_are_not_shuffled(spark, capsys):
    documents_df = spark.range(500).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "repeat('a ', id % 7) AS text"
    )
    mixing.repeat(
        mixing.mix(documents_df, mixing.word_count("text"), (1, 2, 3), per_token=True)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts_df = make_df(
        spark,
        [(None,), ("",), (" a\tb\x0bc\r\n",), ("a\N{NBSP}b",), ("w " * 100_000,)],
        "text string",
    )
    assert collect_rows(texts_df.select(mixing.word_count("text"))) == [
        (0,),
        (0,),
        (3,),
        (1,),
        (100_000,),
    ]
