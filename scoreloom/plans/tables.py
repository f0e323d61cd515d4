"""Schemas and readers for the standard tables, each stored as ``<name>.parquet`` in a shared directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.model import Model
from scoreloom.models.store import load_model
from scoreloom.operators.series import Series
from scoreloom.sources.tables import repartition_if_small, stream_table

# Input columns of the stored models, in model input order, and the class labels of each target.
LOAN_INPUT_TYPES = {
    "loan_amnt": "DOUBLE",
    "term": "STRING",
    "int_rate": "DOUBLE",
    "installment": "DOUBLE",
    "emp_length": "STRING",
    "home_ownership": "STRING",
    "annual_inc": "DOUBLE",
    "verification_status": "STRING",
    "addr_state": "STRING",
    "dti": "DOUBLE",
    "delinq_2yrs": "INT",
    "inq_last_6mths": "INT",
    "pub_rec": "INT",
    "revol_bal": "DOUBLE",
    "revol_util": "DOUBLE",
    "total_acc": "INT",
}
LOAN_INPUTS = list(LOAN_INPUT_TYPES)
NUMERIC_LOAN_INPUTS = [
    name for name, dtype in LOAN_INPUT_TYPES.items() if dtype != "STRING"
]
LOAN_CLASSES = ["0", "1"]

SENSORS = [
    "psa_bar",
    "psb_bar",
    "psc_bar",
    "psd_bar",
    "pse_bar",
    "psf_bar",
    "fsa_vol_flow",
    "fsb_vol_flow",
    "tsa_temp",
    "tsb_temp",
    "tsc_temp",
    "tsd_temp",
    "pump_eff",
    "vs_vib",
    "cool_pwr_pct",
    "eff_fact_pct",
]
COOLER_CLASSES = ["3", "100", "20"]
RIG_SERIES = Series(keys=["rig_id"], order=["ts", "cycle_id"])

CREDIT_COLUMNS = [
    "id",
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    "pay_0",
    "pay_2",
    "pay_3",
    "pay_4",
    "pay_5",
    "pay_6",
    "bill_amt1",
    "bill_amt2",
    "bill_amt3",
    "bill_amt4",
    "bill_amt5",
    "bill_amt6",
    "pay_amt1",
    "pay_amt2",
    "pay_amt3",
    "pay_amt4",
    "pay_amt5",
    "pay_amt6",
    "default_next_month",
]

CHARGES = ["day_charge", "eve_charge", "night_charge", "intl_charge"]
CHURN_INPUTS = ["intl_plan", *CHARGES, "custserv_calls"]
CHURN_CLASSES = ["False.", "True."]

SCHEMAS = {
    "loans": f"""id BIGINT, {", ".join(f"{name} {dtype}" for name, dtype in LOAN_INPUT_TYPES.items())},
        issue_d DATE, emp_title STRING, loan_desc STRING, bad_loan INT""",
    "loan_lines": "line_id BIGINT, sent_at TIMESTAMP_NTZ, raw_line STRING",
    "holidays": "holiday_date DATE, addr_state STRING, holiday_name STRING",
    "sensor_cycles": f"""cycle_id BIGINT, rig_id BIGINT, ts TIMESTAMP_NTZ,
        {", ".join(f"{name} FLOAT" for name in SENSORS)}, cool_cond_y INT""",
    "sensor_feed": "msg_id BIGINT, rig_id BIGINT, sent_at TIMESTAMP_NTZ, raw_line STRING",
    "sensor_files": """file_id BIGINT, rig_id BIGINT, file_name STRING, layout STRING,
        modified_at TIMESTAMP_NTZ, body STRING""",
    "sensor_record_files": "file_id BIGINT, file_name STRING, file_format STRING, body BINARY",
    "credit_files": "file_id BIGINT, file_name STRING, body BINARY",
    "churn_accounts": f"""account_id BIGINT, intl_plan STRING, {", ".join(f"{name} DOUBLE" for name in CHARGES)},
        custserv_calls INT, signup_date DATE, churn STRING""",
    "score_requests": "request_id BIGINT, caller_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
}


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raw tables have none because their columns aren't known in advance."""
        return self.spark.read.load(self.path(name), "parquet", SCHEMAS.get(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if the scan is too small to use all cores."""
        return repartition_if_small(self.read(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        return repartition_if_small(
            stream_table(self.spark, self.path(name), SCHEMAS[name]), self.path(name)
        )

    def distinct_cycles(self) -> DataFrame:
        """Read the sensor cycles, deduplicating redelivered records by ``cycle_id``."""
        return self.read("sensor_cycles").dropDuplicates(["cycle_id"])

    def model(self, model_id: str, store: str = "models") -> Model:
        return load_model(self.spark, self.path(store), model_id)


def class_columns(model: Model, prefix: str = "p") -> list[Column]:
    """Alias a classifier's outputs as ``<prefix>_<class>``, lowercasing the label and stripping trailing dots."""
    return [
        sql.column(name).alias(f"{prefix}_{label.lower().rstrip('.')}")
        for name, label in zip(model.output_names, model.classes)
    ]


def is_defaulted() -> Column:
    """Return whether a loan defaulted, or null if it is still active."""
    return F.when(F.col("bad_loan").isin(0, 1), F.col("bad_loan") == 1)


def is_labelled_loan() -> Column:
    return F.col("bad_loan").isin(0, 1)
