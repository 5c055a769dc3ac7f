"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tripmosaic.columns import FEATURE_SOURCES
from tripmosaic.operators import audits, cleaning, joins
from tripmosaic.queries import cleaning_sql
from tripmosaic.queries.catalogue import all_queries
from tripmosaic.queries.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_cleaning_prunes_columns_pushes_down_filters_and_pre_aggregates_before_one_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        cleaning.strict_survivors(
            Dataset(spark, data_dir).raw(), ["trip_key", "trip_miles"]
        )
    )
    assert "GreaterThan(trip_miles,0.0)" in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: .*", plan)[0].count(",") == 7
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_min" in plan


def test_deduplicating_feature_columns_avoids_sort(spark, data_dir, plan_of):
    plan = plan_of(
        cleaning.strict_survivors(
            Dataset(spark, data_dir).raw(), ["trip_key", *FEATURE_SOURCES]
        )
    )
    assert (
        count_plan_nodes(plan, "HashAggregate") == 2
        and "partial_min_by" in plan
        and "Sort" not in plan
    )


def test_invalid_records_skip_join_and_duplicates_use_bloom_filter(
    spark, awkward_dir, no_broadcasts
):
    rejected_df = audits.get_rejected_records(Dataset(spark, awkward_dir).raw())
    branches = rejected_df._jdf.queryExecution().sparkPlan().children()
    invalid_plan, duplicates_plan = (branches.apply(i).toString() for i in range(2))
    assert not re.search("Join|Exchange", invalid_plan) and "bit_or" in duplicates_plan
    columns = ["trip_key", "reason", "failed_column", "failed_value", "kept_trip_key"]
    assert_matches_sql(
        rejected_df.select(columns), awkward_dir, cleaning_sql.REJECTED_TRIPS
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    candidate_ids = {
        row.id
        for row in joins.prefilter_by_keys(
            spark.range(90_000), spark.range(0, 90_000, 90), ["id"], 1_000
        ).collect()
    }
    assert candidate_ids >= set(range(0, 90_000, 90)) and len(candidate_ids) < 1_010


@pytest.mark.parametrize(
    "name", ["labelled_trips", "apply_saved_scaler", "pca_projection"]
)
def test_applying_fitted_parameters_avoids_shuffles_joins_and_python_udfs(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", plan_of(all_queries()[name](spark, data_dir))
    )


def test_cluster_filter_does_not_duplicate_feature_expressions(
    spark, data_dir, plan_of
):
    labelled_df = Dataset(spark, data_dir).labelled().select("trip_key", "cluster")
    assert plan_of(labelled_df.where("cluster = 3")).count("LOG1P") == 3


@pytest.mark.parametrize(
    "name", ["categorical_top10", "segment_top_routes", "typical_and_odd_trips"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, data_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(all_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_rule_audit",
        "cleaning_policy_diff",
        "correlation_matrix",
        "approx_distinct_counts",
    ],
)
def test_wide_reports_scan_once(spark, data_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, data_dir))
    assert count_plan_nodes(plan, "Scan parquet") == 1 and not re.search(
        "Cartesian|NestedLoop", plan
    )


def test_lookup_join_without_broadcast_spreads_skewed_key_across_partitions(
    spark, no_broadcasts
):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS found")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], 4_500).withColumn(
            "task", F.spark_partition_id()
        )
        result = joined_df.toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(result) == 9_000 and result.found.equals(
        (-result.key).where(result.key % 2 == 0)
    )
    assert result.task.value_counts().max() < 9_000 / 4


def test_deduplicating_string_columns_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(cleaning.strict_survivors(Dataset(spark, awkward_dir).raw()))
    assert count_plan_nodes(plan, "SortAggregate") == 0
    assert (
        count_plan_nodes(plan, "Exchange") == 1
        and count_plan_nodes(plan, "WindowGroupLimit") == 2
    )
