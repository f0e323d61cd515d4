"""Training plans for the standard tables. Every model is saved to a model store for scoring jobs to load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.explain.reports import (
    compute_feature_importances,
    write_forecast_experiment_report,
)
from scoreloom.features import DatePart, TargetEncoding, WeightOfEvidence
from scoreloom.functions import sql
from scoreloom.models.model import Input, Model
from scoreloom.models.store import load_model, save_model
from scoreloom.operators.binding import infer_model_inputs
from scoreloom.operators.scoring import predicted_class, score
from scoreloom.operators.splitting import assign_split
from scoreloom.plans.tables import (
    CHURN_CLASSES,
    CHURN_INPUTS,
    COOLER_CLASSES,
    LOAN_CLASSES,
    LOAN_INPUTS,
    NUMERIC_LOAN_INPUTS,
    SENSORS,
    Tables,
    class_columns,
)
from scoreloom.runtime.workspace import materialize, new_workspace_path
from scoreloom.sinks.datasets import DatasetStore
from scoreloom.sinks.folders import NumberedFolders
from scoreloom.streaming.rows import score_stream
from scoreloom.training.boosting import BoostedTrees
from scoreloom.training.experiment import (
    Experiment,
    run_experiment,
    run_forecast_experiment,
)
from scoreloom.training.feature_search import FeatureSearch
from scoreloom.training.linear import Linear
from scoreloom.training.preparation import (
    LABEL,
    Design,
    Problem,
    StandardFeatures,
    build_training_matrix,
)
from scoreloom.training.rulefit import RuleFit, describe_rules
from scoreloom.training.selection import ExperimentSettings

_OLDER_LOAN = "coalesce(issue_d < DATE '2023-01-01', false)"


def _save_and_reload_model(spark: SparkSession, model: Model) -> Model:
    """Save the model to a store and reload it, as a scoring job would."""
    store_path = new_workspace_path(spark, "models")
    return load_model(spark, store_path, save_model(spark, store_path, model))


def _fit_on_all_and_score(
    learner: Linear, df: DataFrame, problem: Problem
) -> tuple[Model, DataFrame]:
    """Fit and score all rows. With no labelled rows or an empty class, no optimum exists and the outputs are null."""
    matrix = build_training_matrix(df, problem)
    inputs_df = df.drop(problem.target)
    if not matrix.is_learnable:
        model = matrix.model()
        return model, inputs_df.withColumns(
            {name: F.lit(None).cast("double") for name in model.output_names}
        )
    model = learner.fit(matrix)
    save_model(df.sparkSession, new_workspace_path(df.sparkSession, "models"), model)
    return model, score(inputs_df, model)


def _split_column(problem: Problem) -> Column:
    split = assign_split(problem.keys, {"train": 75, "test": 25})
    return F.when(problem.label().isNull(), "unlabelled").otherwise(split)


def _fit_on_train_and_score(
    learner: BoostedTrees, df: DataFrame, problem: Problem
) -> tuple[Model, DataFrame]:
    """Add a ``split`` column, fit on 75% of the labelled rows and score all rows with the exported model."""
    split_df = df.withColumn("split", _split_column(problem))
    model = _save_and_reload_model(
        df.sparkSession,
        learner.fit(build_training_matrix(split_df.where("split = 'train'"), problem)),
    )
    return model, score(split_df, model)


def train_glm_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a ridge logistic regression on the numeric inputs and return each loan's default probability."""
    loans_df = Tables(spark, sf_dir).read("loans")
    problem = Problem(
        "bad_loan",
        ["id"],
        infer_model_inputs(loans_df, NUMERIC_LOAN_INPUTS),
        LOAN_CLASSES,
    )
    _, scored_df = _fit_on_all_and_score(Linear(l2=0.005), loans_df, problem)
    return scored_df.select("id", sql.column("bad_loan.1").alias("bad_loan_1"))


def train_glm_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each cycle's efficiency from the other sensors using least-squares regression."""
    cycles_df = materialize(Tables(spark, sf_dir).distinct_cycles())
    target = "eff_fact_pct"
    problem = Problem(
        target,
        ["cycle_id"],
        infer_model_inputs(cycles_df, [name for name in SENSORS if name != target]),
    )
    _, scored_df = _fit_on_all_and_score(Linear(l2=0.0), cycles_df, problem)
    return scored_df.select("cycle_id", F.col(target).alias("prediction"))


def train_glm_multinomial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a ridge softmax regression on the sensors and return each cycle's cooler condition probabilities."""
    cycles_df = materialize(Tables(spark, sf_dir).distinct_cycles())
    problem = Problem(
        "cool_cond_y",
        ["cycle_id"],
        infer_model_inputs(cycles_df, SENSORS),
        COOLER_CLASSES,
    )
    model, scored_df = _fit_on_all_and_score(Linear(l2=0.005), cycles_df, problem)
    return scored_df.select("cycle_id", *class_columns(model))


def train_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train boosted trees on numeric and categorical inputs and return each loan's default probability."""
    loans_df = Tables(spark, sf_dir).spread("loans")
    problem = Problem(
        "bad_loan", ["id"], infer_model_inputs(loans_df, LOAN_INPUTS), LOAN_CLASSES
    )
    _, scored_df = _fit_on_train_and_score(BoostedTrees(), loans_df, problem)
    return scored_df.select(
        "id", "bad_loan", "split", sql.column("bad_loan.1").alias("bad_loan_1")
    )


def train_imbalanced_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train boosted trees with balanced class weights and return each account's churn probability."""
    accounts_df = Tables(spark, sf_dir).read("churn_accounts")
    problem = Problem(
        "churn",
        ["account_id"],
        infer_model_inputs(accounts_df, CHURN_INPUTS),
        CHURN_CLASSES,
    )
    _, scored_df = _fit_on_train_and_score(
        BoostedTrees(balanced=True), accounts_df, problem
    )
    return scored_df.select(
        "account_id", "churn", "split", sql.column("churn.True.").alias("p_true")
    )


def cooler_train_deploy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, export and reload a boosted tree model, then predict each cycle's cooler condition."""
    cycles_df = materialize(Tables(spark, sf_dir).distinct_cycles())
    problem = Problem(
        "cool_cond_y",
        ["cycle_id"],
        infer_model_inputs(cycles_df, SENSORS),
        COOLER_CLASSES,
    )
    model, scored_df = _fit_on_train_and_score(BoostedTrees(), cycles_df, problem)
    prediction = predicted_class(model).alias("predicted_class")
    return scored_df.select(
        "cycle_id", "cool_cond_y", "split", *class_columns(model), prediction
    )


def train_rulefit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train RuleFit and return a short list of SQL rules whose coefficients sum to an account's churn log-odds."""
    accounts_df = Tables(spark, sf_dir).read("churn_accounts")
    problem = Problem(
        "churn",
        ["account_id"],
        infer_model_inputs(accounts_df, CHURN_INPUTS),
        CHURN_CLASSES,
    )
    model, rules = RuleFit().fit_rules(build_training_matrix(accounts_df, problem))
    save_model(spark, new_workspace_path(spark, "models"), model)
    return describe_rules(accounts_df, model, rules)


def experiment_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank four candidate churn models by three-fold cross-validation AUC."""
    experiment = run_experiment(
        Tables(spark, sf_dir)
        .read("churn_accounts")
        .where(F.col("churn").isin(CHURN_CLASSES)),
        "churn",
        ["account_id"],
        new_workspace_path(spark, "experiment"),
        classification=True,
        scorer="AUC",
        dials=ExperimentSettings(accuracy=3, time=4, interpretability=6),
        columns=CHURN_INPUTS,
        classes=CHURN_CLASSES,
    )
    return experiment.leaderboard(spark).withColumnRenamed("score", "cv_auc")


def experiment_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict interest rates for recent and undated loans with the best model trained on pre-2023 loans."""
    loans_df = Tables(spark, sf_dir).read("loans")
    is_older = F.expr(_OLDER_LOAN)
    experiment = run_experiment(
        loans_df.where(is_older),
        "int_rate",
        ["id"],
        new_workspace_path(spark, "experiment"),
        classification=False,
        scorer="RMSE",
        dials=ExperimentSettings(accuracy=1, time=2, interpretability=6),
        columns=[name for name in LOAN_INPUTS if name != "installment"],
        test=loans_df.where(~is_older),
    )
    return spark.read.parquet(experiment.predictions).selectExpr(
        "id", "int_rate AS prediction"
    )


def experiment_mixed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict default risk for recent and undated loans from numeric, categorical, date and free-text columns."""
    loans_df = Tables(spark, sf_dir).read("loans")
    is_older = F.expr(_OLDER_LOAN)
    experiment = run_experiment(
        loans_df.where(is_older),
        "bad_loan",
        ["id"],
        new_workspace_path(spark, "experiment"),
        classification=True,
        scorer="AUC",
        dials=ExperimentSettings(accuracy=1, time=2, interpretability=6),
        columns=[*LOAN_INPUTS, "issue_d", "emp_title", "loan_desc"],
        classes=LOAN_CLASSES,
        test=loans_df.where(~is_older),
        engineer=StandardFeatures(
            free_texts=["loan_desc"], evidence=True, date_parts=["year", "month"]
        ),
    )
    scored_df = score(
        loans_df.where(~is_older),
        load_model(spark, experiment.store, experiment.model_key),
    )
    return scored_df.select(
        "id", "bad_loan", sql.column("bad_loan.1").alias("bad_loan_1")
    )


def _fit_title_state_month_features(examples: DataFrame, problem: Problem) -> Design:
    steps = [
        TargetEncoding.fit(examples, ["emp_title"], F.col(LABEL), "CVTE:emp_title"),
        WeightOfEvidence.fit(examples, ["addr_state"], F.col(LABEL), "WoE:addr_state"),
        DatePart("issue_d", "month", "Date:issue_d:month"),
    ]
    return Design.of(problem, steps)


def model_with_steps_deploy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of raw loans with a reloaded model that includes its job title and state encodings."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "loan-stream")
    inputs = [
        Input("int_rate", "Float64"),
        Input("emp_title", "RawStr"),
        Input("addr_state", "RawStr"),
    ]
    problem = Problem(
        "bad_loan",
        ["id"],
        [*inputs, Input("issue_d", "Time")],
        LOAN_CLASSES,
        fold="pmod(id, 5)",
    )
    model = Linear(l2=0.005).fit(
        build_training_matrix(
            tables.read("loans"), problem, _fit_title_state_month_features
        )
    )
    score_stream(
        tables.stream("loans").drop("bad_loan"),
        _save_and_reload_model(spark, model),
        ["id"],
        output_dir,
    ).awaitTermination()
    scores_df = NumberedFolders(spark, f"{output_dir}/scores").read()
    return scores_df.selectExpr(
        "id",
        "features.`1_CVTE:emp_title` AS title_encoded",
        "features.`2_WoE:addr_state` AS state_woe",
        "`bad_loan.1` AS bad_loan_1",
    )


def _run_power_forecast(cycles_df: DataFrame) -> Experiment:
    output_dir = new_workspace_path(cycles_df.sparkSession, "experiment")
    settings = ExperimentSettings(accuracy=1, time=2, interpretability=6)
    return run_forecast_experiment(
        cycles_df,
        "cool_pwr_pct",
        ["rig_id"],
        "cycle_id",
        output_dir,
        test_days=14,
        dials=settings,
    )


def experiment_timeseries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cycle's cooling power for the last two weeks, with its forecast from the rig's earlier cycles."""
    forecasts_df = spark.read.parquet(
        _run_power_forecast(Tables(spark, sf_dir).read("sensor_cycles")).predictions
    )
    return forecasts_df.selectExpr(
        "cycle_id", "rig_id", "actual", "cool_pwr_pct AS prediction"
    )


def timeseries_train_interpret(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and reload a cooling power forecast model, then report its errors on the raw cycles by rig and week."""
    cycles_df = Tables(spark, sf_dir).read("sensor_cycles")
    report_store = DatasetStore(spark, new_workspace_path(spark, "reports"))
    experiment = _run_power_forecast(cycles_df)
    report_key = write_forecast_experiment_report(
        report_store, experiment.store, experiment.model_key, cycles_df, test_days=14
    )
    return report_store.load(report_key).withColumnRenamed("period_start", "week_start")


def experiment_feature_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select up to five loan default features and return their importances with details of the best model."""
    loans_df = Tables(spark, sf_dir).read("loans")
    settings = ExperimentSettings(accuracy=1, time=2, interpretability=6)
    experiment = run_experiment(
        loans_df,
        "bad_loan",
        ["id"],
        new_workspace_path(spark, "experiment"),
        classification=True,
        scorer="AUC",
        dials=settings,
        columns=[*LOAN_INPUTS, "emp_title"],
        classes=LOAN_CLASSES,
        engineer=FeatureSearch(settings, max_features=5),
    )
    learner, auc = experiment.standings[0]
    best_model_cols = {
        "family": F.lit(learner.family),
        "settings": F.lit(repr(learner)),
        "held_out_auc": F.lit(auc).cast("double"),
    }
    return compute_feature_importances(experiment.model, loans_df).withColumns(
        best_model_cols
    )
