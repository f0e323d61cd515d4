"""Feature engineering plans for the standard tables. For loans, the labelled rows form the training set."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.binning import MonotonicBins, QuantileBins, fixed_width_bin
from scoreloom.features.calendar import with_date_parts, with_holiday_flag
from scoreloom.features.encoders import (
    Frequency,
    GroupStatistics,
    LabelIndex,
    OneHot,
    TargetEncoding,
    WeightOfEvidence,
)
from scoreloom.features.folds import training_rows, with_folds
from scoreloom.features.interactions import Interaction, pairwise_interactions
from scoreloom.features.isolation import fit_isolation_forest, with_anomaly_score
from scoreloom.features.lags import (
    compute_lag_aggregates,
    compute_lag_ewma,
    compute_lags,
)
from scoreloom.features.numeric import Clusters, SingularVectors, Standardisation
from scoreloom.features.steps import apply_steps, save_steps
from scoreloom.features.text import TextScore, compute_tfidf
from scoreloom.jobs.frames import write_engineered_frames
from scoreloom.models.store import save_model
from scoreloom.operators.scoring import class_index
from scoreloom.plans.tables import (
    CHARGES,
    CHURN_CLASSES,
    COOLER_CLASSES,
    LOAN_INPUTS,
    RIG_SERIES,
    SENSORS,
    Tables,
    is_defaulted,
    is_labelled_loan,
)
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import materialize, new_workspace_path
from scoreloom.sinks.datasets import DatasetStore


def _with_loan_folds(loans: DataFrame) -> DataFrame:
    return with_folds(loans, F.col("id"), is_labelled_loan())


def _read_loans_with_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _with_loan_folds(Tables(spark, sf_dir).read("loans"))


def transform_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build churn features for the train, validation and test splits, fitting the steps on the train split only."""
    is_churned = class_index(CHURN_CLASSES, "churn") == 1
    is_recent = F.expr("signup_date >= DATE '2023-07-01'")
    split_expr = (
        F.when(is_churned.isNull(), "test").when(is_recent, "valid").otherwise("train")
    )
    accounts = (
        Tables(spark, sf_dir).read("churn_accounts").withColumn("frame", split_expr)
    )
    accounts = with_folds(accounts, F.col("account_id"), F.col("frame") == "train")
    fit_tasks = [
        lambda: MonotonicBins.fit(
            training_rows(accounts), "custserv_calls", is_churned, "calls_bin"
        ),
        lambda: TargetEncoding.fit(accounts, ["intl_plan"], is_churned, "plan_encoded"),
    ]
    binner, plan_encoder = run_concurrently(spark, fit_tasks)
    calls_encoder = WeightOfEvidence.fit(
        binner.apply(accounts), ["calls_bin"], is_churned, "calls_woe"
    )
    steps = [
        plan_encoder,
        Interaction("total", ["day_charge", "eve_charge"], "day_eve_sum"),
        binner,
        calls_encoder,
    ]
    feature_names = {
        "intl_charge": "Original:intl_charge",
        "night_charge": "Original:night_charge",
        "plan_encoded": "CVTE:intl_plan",
        "day_eve_sum": "InteractionAdd:day_charge:eve_charge",
        "calls_woe": "NumToCatWoEMonotonic:custserv_calls",
    }

    store = DatasetStore(spark, new_workspace_path(spark, "frames"))
    splits = {
        name: accounts.where(F.col("frame") == name)
        for name in ("train", "valid", "test")
    }
    key_cols = ["account_id", "frame"]
    dataset_keys = write_engineered_frames(
        store, splits, steps, feature_names, key_cols, "churn", f"{store.folder}/steps"
    )
    return reduce(DataFrame.union, map(store.load, dataset_keys.values())).toDF(
        *key_cols, *feature_names, "churn"
    )


def feature_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sum, difference, product and ratio of each pair of an account's four charges."""
    return pairwise_interactions(
        Tables(spark, sf_dir).read("churn_accounts"), ["account_id"], CHARGES
    )


def feature_target_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode each loan's job title with its smoothed out-of-fold default rate."""
    loans = _read_loans_with_folds(spark, sf_dir)
    encoded = TargetEncoding.fit(loans, ["emp_title"], is_defaulted(), "encoded").apply(
        loans
    )
    return encoded.selectExpr("id", "encoded_count AS n_fit", "encoded")


def feature_woe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each loan's state and debt-to-income bin (width 5) as out-of-fold weight of evidence."""
    loans = _read_loans_with_folds(spark, sf_dir).withColumn(
        "dti_bin", fixed_width_bin("dti", 5)
    )
    output_cols = {"addr_state": "state_woe", "dti_bin": "dti_woe"}
    fit_tasks = [
        partial(WeightOfEvidence.fit, loans, [name], is_defaulted(), output)
        for name, output in output_cols.items()
    ]
    return apply_steps(loans, run_concurrently(spark, fit_tasks)).select(
        "id", *output_cols.values()
    )


def feature_woe_monotonic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin credit utilisation by strictly increasing risk and encode the bins as out-of-fold weight of evidence."""
    loans = _read_loans_with_folds(spark, sf_dir)
    binned = MonotonicBins.fit(
        training_rows(loans), "revol_util", is_defaulted(), "bin_start"
    ).apply(loans)
    woe_encoder = WeightOfEvidence.fit(binned, ["bin_start"], is_defaulted(), "woe")
    return woe_encoder.apply(binned).select("id", "bin_start", "woe")


def feature_binned_target_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply out-of-fold target encoding to each loan's income decile, alone and crossed with home ownership."""
    loans = _read_loans_with_folds(spark, sf_dir)
    binned = QuantileBins.fit(training_rows(loans), "annual_inc", "income_bin").apply(
        loans
    )
    inputs_by_output = {
        "bin_encoded": ["income_bin"],
        "cross_encoded": ["income_bin", "home_ownership"],
    }
    fit_tasks = [
        partial(TargetEncoding.fit, binned, columns, is_defaulted(), output)
        for output, columns in inputs_by_output.items()
    ]
    return apply_steps(binned, run_concurrently(spark, fit_tasks)).select(
        "id", "income_bin", *inputs_by_output
    )


def feature_group_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each loan's state as the out-of-fold mean and standard deviation of income in that state."""
    loans = _read_loans_with_folds(spark, sf_dir)
    encoded = GroupStatistics.fit(loans, ["addr_state"], "annual_inc", "income").apply(
        loans
    )
    return encoded.selectExpr(
        "id", "income_count AS n_fit", "income_mean", "income_stddev"
    )


def feature_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency-encode each loan's job title and (state, home ownership) pair using training set counts."""
    loans = _read_loans_with_folds(spark, sf_dir)
    inputs_by_output = {
        "title_count": ["emp_title"],
        "state_home_count": ["addr_state", "home_ownership"],
    }
    fit_tasks = [
        partial(Frequency.fit, training_rows(loans), columns, output)
        for output, columns in inputs_by_output.items()
    ]
    return apply_steps(loans, run_concurrently(spark, fit_tasks)).select(
        "id", *inputs_by_output
    )


def feature_label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode each loan's job title and state as indices into the sorted training categories."""
    loans = _read_loans_with_folds(spark, sf_dir)
    output_cols = {"emp_title": "title_index", "addr_state": "state_index"}
    fit_tasks = [
        partial(LabelIndex.fit, training_rows(loans), name, output)
        for name, output in output_cols.items()
    ]
    return apply_steps(loans, run_concurrently(spark, fit_tasks)).select(
        "id", *output_cols.values()
    )


def feature_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode home ownership, returning one row per loan and category seen in training."""
    loans = _read_loans_with_folds(spark, sf_dir)
    encoded = OneHot.fit(training_rows(loans), "home_ownership").apply(loans)
    return encoded.select("id", "level_index", "level_text", "indicator")


def feature_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract date parts and epoch seconds from each deduplicated cycle's timestamp."""
    date_parts = with_date_parts(
        Tables(spark, sf_dir).distinct_cycles().select("cycle_id", "ts"), "ts"
    )
    return date_parts.drop("ts").withColumnRenamed("ts_epoch_seconds", "epoch_seconds")


def feature_holiday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each loan was issued on a holiday in its state."""
    tables = Tables(spark, sf_dir)
    flagged = with_holiday_flag(
        tables.read("loans"), "issue_d", "addr_state", tables.read("holidays")
    )
    return flagged.select("id", "is_holiday")


def feature_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute three cooling power lags and their differences for each cycle, partitioned by rig."""
    lagged = compute_lags(
        Tables(spark, sf_dir).read("sensor_cycles"), RIG_SERIES, "cool_pwr_pct"
    )
    return lagged.select(
        "cycle_id", "rig_id", "lag_1", "lag_2", "lag_3", "diff_1_2", "diff_1_3"
    )


def feature_lag_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling aggregates for each cycle over its rig's previous ten cooling power readings."""
    aggregated = compute_lag_aggregates(
        Tables(spark, sf_dir).read("sensor_cycles"),
        RIG_SERIES,
        "cool_pwr_pct",
        depth=10,
    )
    return aggregated.select(
        "cycle_id", "rig_id", "lag_count", "lag_mean", "lag_min", "lag_max"
    )


def feature_ewma_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of the rig's previous ten cooling power readings per cycle."""
    smoothed = compute_lag_ewma(
        Tables(spark, sf_dir).read("sensor_cycles"),
        RIG_SERIES,
        "cool_pwr_pct",
        depth=10,
        decay=0.7,
    )
    return smoothed.select("cycle_id", "rig_id", "ewma")


def feature_text_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each token in each loan description."""
    return compute_tfidf(Tables(spark, sf_dir).spread("loans"), ["id"], "loan_desc")


def feature_text_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict an out-of-fold probability of default from each loan description."""
    loans = _with_loan_folds(Tables(spark, sf_dir).spread("loans"))
    step = TextScore.fit(loans, "loan_desc", is_defaulted(), "text_score")
    save_steps(spark, [step], new_workspace_path(spark, "text-steps"))
    return step.apply(loans).select("id", "fold", "text_score")


def feature_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cycle's five centroid distances, its nearest cluster and the cluster's out-of-fold failure rate."""
    is_failing = class_index(COOLER_CLASSES, "cool_cond_y") == COOLER_CLASSES.index("3")
    cycles = materialize(
        Tables(spark, sf_dir)
        .distinct_cycles()
        .select("cycle_id", *SENSORS, "cool_cond_y")
    )
    scaler = Standardisation.fit(cycles, SENSORS)
    scaled = with_folds(scaler.apply(cycles), F.col("cycle_id"), is_failing.isNotNull())
    cluster_model = Clusters.fit(scaled, SENSORS, count=5)
    clustered = cluster_model.apply(scaled)
    encoder = TargetEncoding.fit(
        clustered, ["cluster_id"], is_failing, "cluster_encoded"
    )
    save_steps(
        spark,
        [scaler, cluster_model, encoder],
        new_workspace_path(spark, "cluster-steps"),
    )
    distance_cols = [f"dist_{index}" for index in range(len(cluster_model.centroids))]
    return encoder.apply(clustered).select(
        "cycle_id", "cluster_id", *distance_cols, "cluster_encoded"
    )


def feature_svd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each cycle's standardised readings onto the top three singular vectors."""
    cycles = materialize(
        Tables(spark, sf_dir).distinct_cycles().select("cycle_id", *SENSORS)
    )
    scaler = Standardisation.fit(cycles, SENSORS)
    steps = [scaler, SingularVectors.fit(scaler.apply(cycles), SENSORS, count=3)]
    save_steps(spark, steps, new_workspace_path(spark, "svd-steps"))
    return apply_steps(cycles, steps).select("cycle_id", "svd_1", "svd_2", "svd_3")


def feature_isolation_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an isolation forest anomaly score from each deduplicated cycle's readings."""
    cycles = materialize(
        Tables(spark, sf_dir).distinct_cycles().select("cycle_id", *SENSORS)
    )
    forest = fit_isolation_forest(cycles, ["cycle_id"], SENSORS)
    save_model(spark, new_workspace_path(spark, "models"), forest)
    return with_anomaly_score(cycles, forest).select("cycle_id", "anomaly_score")


def feature_isolation_forest_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an isolation forest anomaly score from each loan's numeric and categorical inputs."""
    loans = Tables(spark, sf_dir).spread("loans")
    forest = fit_isolation_forest(loans, ["id"], LOAN_INPUTS)
    save_model(spark, new_workspace_path(spark, "models"), forest)
    return with_anomaly_score(loans, forest).select("id", "anomaly_score")
