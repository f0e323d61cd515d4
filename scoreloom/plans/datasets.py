"""Staging, splitting and profiling datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.jobs.datasets import SplitPercentages, split_dataset
from scoreloom.plans.tables import CREDIT_COLUMNS, NUMERIC_LOAN_INPUTS, SENSORS, Tables
from scoreloom.profiling.charts import generate_charts
from scoreloom.profiling.columns import (
    approximate_profile,
    infer_types,
    profile,
    compute_top_levels,
)
from scoreloom.profiling.distributions import compute_correlations, compute_histograms
from scoreloom.runtime.workspace import materialize, new_workspace_path
from scoreloom.sinks.datasets import DatasetStore


def dataset_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the loans as a CSV dataset and read them back."""
    loans_df = Tables(spark, sf_dir).spread("loans")
    store = DatasetStore(spark, new_workspace_path(spark, "datasets"))
    key = store.stage_csv(loans_df)
    columns = [
        "id",
        "loan_amnt",
        "term",
        "total_acc",
        "issue_d",
        "emp_length",
        "emp_title",
        "loan_desc",
        "bad_loan",
    ]
    return (store.load(key) if key else loans_df.limit(0)).select(*columns)


def dataset_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the split that each card account is stored in: estimation 80%, validation 1%, holdout 19%."""
    accounts_df = Tables(spark, sf_dir).read("credit_accounts")
    store = DatasetStore(spark, new_workspace_path(spark, "datasets"))
    keys = split_dataset(
        store,
        accounts_df,
        ["row_no"],
        SplitPercentages(estimation=80, validation=1, seed=1),
    )
    split_dfs = (
        store.load(key).select("row_no", "id", F.lit(name).alias("split"))
        for name, key in keys.items()
    )
    return reduce(DataFrame.union, split_dfs)


def dataset_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each string column of the card accounts from all of its values."""
    return infer_types(Tables(spark, sf_dir).spread("credit_accounts"), CREDIT_COLUMNS)


def dataset_profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an exact profile of each numeric loan input."""
    return profile(Tables(spark, sf_dir).spread("loans"), NUMERIC_LOAN_INPUTS)


def dataset_profile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a single-pass approximate profile of each sensor, without deduplicating the cycles."""
    return approximate_profile(Tables(spark, sf_dir).spread("sensor_cycles"), SENSORS)


def dataset_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each sensor, over the distinct cycles."""
    return compute_histograms(
        Tables(spark, sf_dir).read("sensor_cycles"),
        SENSORS,
        bins=20,
        distinct_on=["cycle_id"],
    )


def dataset_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations over the distinct cycles that have both readings."""
    return compute_correlations(Tables(spark, sf_dir).distinct_cycles(), SENSORS)


def dataset_top_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent levels of each categorical loan column."""
    columns = [
        "term",
        "emp_length",
        "home_ownership",
        "verification_status",
        "addr_state",
        "emp_title",
    ]
    return compute_top_levels(Tables(spark, sf_dir).read("loans"), columns, top=20)


def dataset_auto_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate up to 100 automatically selected charts of the distinct cycles, with one row per data point."""
    return generate_charts(
        materialize(Tables(spark, sf_dir).distinct_cycles().drop("cycle_id", "rig_id")),
        max_charts=100,
    )
