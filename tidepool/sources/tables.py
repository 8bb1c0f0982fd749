"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps the contract between jobs explicit and
lets Spark prune columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "array<double>": T.ArrayType(T.DoubleType()),
}


def _schema(spec: str) -> T.StructType:
    """Schema from a flat ``name type, ...`` list (no JVM needed at import)."""
    fields = []
    for item in spec.split(", "):
        name, typ = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ.strip()], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "subscribers": _schema(
        "user_id bigint, state string, area_code int, intl_plan string, vmail_plan string, "
        "vmail_message int, custserv_calls int, churn string, joined_at timestamp"
    ),
    "calls": _schema("user_id bigint, call_type string, duration double, started_at timestamp"),
    "applications": _schema(
        "sk_id_curr bigint, date_partition date, code_gender string, flag_own_car string, "
        "flag_own_realty string, name_contract_type string, name_type_suite string, "
        "name_income_type string, name_education_type string, name_family_status string, "
        "name_housing_type string, occupation_type string, weekday_appr_process_start string, "
        "organization_type string, fondkapremont_mode string, housetype_mode string, "
        "wallsmaterial_mode string, emergencystate_mode string, target int, days_birth bigint, "
        "days_employed bigint, days_registration double, days_id_publish bigint, "
        "amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double, "
        "cnt_children int, cnt_fam_members double, own_car_age double, "
        "region_population_relative double, ext_source_1 double, ext_source_2 double, "
        "ext_source_3 double"
    ),
    "bureau": _schema(
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, credit_currency string, "
        "credit_type string, days_credit bigint, credit_day_overdue bigint, "
        "days_credit_enddate double, days_enddate_fact double, days_credit_update bigint, "
        "amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double, "
        "amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double, "
        "amt_annuity double"
    ),
    "bureau_balance": _schema("sk_id_bureau bigint, months_balance int, status string"),
    "previous_applications": _schema(
        "sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, "
        "weekday_appr_process_start string, flag_last_appl_per_contract string, "
        "name_cash_loan_purpose string, name_contract_status string, name_payment_type string, "
        "code_reject_reason string, name_client_type string, name_goods_category string, "
        "name_portfolio string, name_product_type string, channel_type string, "
        "name_seller_industry string, name_yield_group string, product_combination string, "
        "amt_annuity double, amt_application double, amt_credit double, amt_down_payment double, "
        "amt_goods_price double, hour_appr_process_start int, rate_down_payment double, "
        "days_decision bigint, cnt_payment double, days_first_drawing double, "
        "days_first_due double, days_last_due_1st_version double, days_last_due double, "
        "days_termination double, nflag_insured_on_approval double"
    ),
    "installments": _schema(
        "sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, "
        "num_instalment_number int, days_instalment double, days_entry_payment double, "
        "amt_instalment double, amt_payment double"
    ),
    "card_balance": _schema(
        "sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double, "
        "amt_credit_limit_actual bigint, amt_drawings_atm_current double, "
        "cnt_drawings_atm_current double, amt_drawings_current double, "
        "cnt_drawings_current double, amt_drawings_other_current double, "
        "cnt_drawings_other_current double, amt_drawings_pos_current double, "
        "cnt_drawings_pos_current double, amt_inst_min_regularity double, "
        "amt_payment_current double, amt_payment_total_current double, "
        "amt_receivable_principal double, amt_recivable double, amt_total_receivable double, "
        "cnt_instalment_mature_cum double, name_contract_status string, sk_dpd bigint, "
        "sk_dpd_def bigint"
    ),
    "shells": _schema(
        "shell_id bigint, type string, longest_shell double, diameter double, height double, "
        "whole_weight double, shucked_weight double, viscera_weight double, "
        "shell_weight double, rings int"
    ),
    "images": _schema(
        "image_id bigint, path string, date_partition date, split string, width int, "
        "height int, file_size bigint, label_path string, label_text string"
    ),
    "detections": _schema(
        "det_id bigint, image_id bigint, model string, x1 double, y1 double, x2 double, "
        "y2 double, conf double, cls int"
    ),
    "predictions": _schema(
        "request_id string, received_at timestamp, logged_at timestamp, endpoint string, "
        "model_version string, user_id bigint, sk_id_curr bigint, shell_id bigint, "
        "body string, status int, latency_ms double, prob double, probs array<double>, "
        "prediction double"
    ),
    "pos_cash": _schema(
        "sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double, "
        "cnt_instalment_future double, name_contract_status string, sk_dpd bigint, sk_dpd_def bigint"
    ),
    "grid_outputs": _schema(
        "output_id bigint, image_id bigint, model string, view int, stride int, anchor int, cell_x int, "
        "cell_y int, logits array<double>"
    ),
    "annotations": _schema("image_id bigint, xml string"),
    "runs": _schema("run_id bigint, epoch int, step bigint, metric string, value double"),
    "documents": _schema("doc_id bigint, text string, lang string, source string, n_chars bigint"),
    "labels": _schema("doc_id bigint, quality int, toxic int"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def tables_version(spark: SparkSession, root: str) -> str:
    """A short name for the tables in folder ``root``; it changes when a table's file is replaced.

    A table that is a folder of files may grow without changing it.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    entries = sorted((f.getPath().getName(), *(() if f.isDirectory() else (f.getLen(), f.getModificationTime()))) for f in found)
    return hashlib.sha256(repr((root.rstrip("/"), entries)).encode()).hexdigest()[:12]
