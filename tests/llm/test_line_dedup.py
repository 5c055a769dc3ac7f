import random
from collections import Counter, defaultdict

from tests.compare import assert_matches_sql
from tests.llm.samples import documents
from tripmosaic.llm import line_dedup, queries, queries_sql
from tripmosaic.llm.line_runs import LineCountStore
from tripmosaic.sources.small import create_small_df

FOOTER = "Twenty code points \U0001f600"
SHORT_LINE = "Nineteen characters"
LINE_OWNER_SCHEMA = "hash binary, doc_id bigint"


def test_sample_documents_match_sql(spark, larger_data_dir):
    assert_matches_sql(
        queries.repeated_lines(spark, larger_data_dir),
        larger_data_dir,
        queries_sql.REPEATED_LINES,
    )


def test_edge_case_rows(spark, either_join):
    rare_line = "Only two documents have this line"
    unique_lines = "\n".join(f"own line number {n:>9}" for n in range(30_000))
    cases = [
        (1, f"{FOOTER}\n{SHORT_LINE}\n\t{FOOTER.upper()}\x0b\r\n", f"{SHORT_LINE}\n"),
        (
            2,
            f"{SHORT_LINE}\n{rare_line}\n{rare_line}\n{FOOTER}",
            f"{SHORT_LINE}\n{rare_line}\n{rare_line}",
        ),
        (90, f"{FOOTER}\n{SHORT_LINE}\n{FOOTER}", f"{FOOTER}\n{SHORT_LINE}\n{FOOTER}"),
        (3, rare_line, rare_line),
        (3, rare_line, rare_line),
        (3, FOOTER, ""),
        (None, f"{rare_line}\n{FOOTER}", rare_line),
        (4, None, None),
        (5, "", ""),
        (6, f"{FOOTER}\n" * 30_000 + unique_lines, unique_lines),
        (7, f"\xa0{FOOTER}", f"\xa0{FOOTER}"),
        *(
            (n, f"{letter} is another letter", f"{letter} is another letter")
            for n, letter in [(8, "ÉÉ"), (9, "éé"), (10, "éÉ")]
        ),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = line_dedup.drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert Counter(result.select("doc_id", "text", "n_chars").collect()) == Counter(
        (doc_id, expected, None if expected is None else len(expected))
        for doc_id, _, expected in cases
    )


def test_runs_are_compacted_by_level_and_match_full_recount(spark, workspace):
    rng = random.Random(0)
    doc_ids_by_hash = defaultdict(set)
    ids = rng.sample(range(1_000), 70)
    for batch_id in range(7):
        rows = [
            (bytes([int(rng.expovariate(0.03)) % 256]), doc_id)
            for doc_id in ids[batch_id::7]
            for _ in range(3)
        ]
        for line_hash, doc_id in rows:
            doc_ids_by_hash[line_hash].add(doc_id)
        LineCountStore(workspace, fanout=2).add(
            create_small_df(spark, rows, LINE_OWNER_SCHEMA), batch_id
        )

    store = LineCountStore(workspace, fanout=2)
    store.add(create_small_df(spark, rows, LINE_OWNER_SCHEMA), 6)
    assert [run[:3] for run in store.runs()] == [(2, 0, 3), (1, 4, 5), (0, 6, 6)]
    expected = [
        (line_hash, max(doc_ids))
        for line_hash, doc_ids in doc_ids_by_hash.items()
        if len(doc_ids) >= 3
    ]
    assert sorted(store.frequent().collect()) == sorted(expected)


def test_already_frequent_line_is_not_stored_again(spark, workspace):
    store = LineCountStore(workspace)
    store.add(
        create_small_df(
            spark, [(b"a", 7), (b"a", 8), (b"a", 9), (b"b", 9)], LINE_OWNER_SCHEMA
        ),
        0,
    )
    store.add(create_small_df(spark, [(b"a", 1), (b"b", 1)], LINE_OWNER_SCHEMA), 1)
    assert spark.read.parquet(store.runs()[1].folder).collect() == [(b"b", 1, 1)]
    plan = store.frequent()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]


def test_empty_table(spark):
    assert line_dedup.dedupe_lines(documents(spark, [])).collect() == []
