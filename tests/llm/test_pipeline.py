"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and benchmark leaks."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import documents, random_text, write_table
from tripmosaic.sources.scratch import materialise
from tripmosaic.sources.small import create_small_df

FOOTER = "All rights are reserved by nobody."
BENCHMARK_ITEM = random_text(999, 30)


def write_corpus(spark, directory, rows) -> str:
    write_table(directory, "documents", documents(spark, rows))
    write_table(
        directory,
        "labels",
        create_small_df(
            spark, [(n, 1, 0) for n in range(40)], "doc_id long, quality int, toxic int"
        ),
    )
    write_table(
        directory,
        "benchmark",
        create_small_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    )
    return str(directory)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        (
            n,
            random_text(n, 150) + f"\n{FOOTER}" * (n < 5),
            "en",
            ("a", "b", None)[n % 3],
        )
        for n in range(60)
    ]
    rows += [
        (100, None),
        (101, random_text(101).upper().replace(" ", "!! ")),
        (102, random_text(50, 150)),
        (103, random_text(103, 20_000), "en", "b"),
        (103, random_text(103, 20_000), "en", "b"),
        (104, random_text(103, 20_000) + " More."),
        (105, f"{random_text(105)} {BENCHMARK_ITEM} {random_text(106)}"),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir) -> dict:
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialise(stage(spark, docs, corpus_dir))
    return stage_outputs


def test_each_stage_removes_only_expected_content(outputs):
    ids = {
        name: Counter(row.doc_id for row in df.select("doc_id").collect())
        for name, df in outputs.items()
    }
    assert ids["input"] - ids["quality"] == Counter([100, 101])
    assert ids["line_dedup"] == ids["quality"]
    assert [
        row.doc_id for row in outputs["line_dedup"].collect() if FOOTER in row.text
    ] == [4]
    assert ids["line_dedup"] - ids["near_dedup"] == Counter([102, 103, 104])
    assert ids["near_dedup"] - ids["decontamination"] == Counter([105])
    assert (
        ids["mixing"].keys() <= ids["decontamination"].keys() and ids["mixing"][0] == 3
    )
    assert all(
        df.dtypes == outputs["input"].dtypes
        for name, df in outputs.items()
        if name != "mixing"
    )


def test_run_matches_stage_by_stage_output_and_cleans_up_intermediates(
    spark, corpus_dir, outputs, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    columns = ["position", "doc_id", "epoch", "text"]
    stream = corpus_pipeline.run(session, corpus_dir).select(columns).collect()
    assert sorted(stream) == sorted(outputs["mixing"].select(columns).collect())
    assert len(list(tmp_path.iterdir())) == 1


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
