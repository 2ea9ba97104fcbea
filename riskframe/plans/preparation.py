"""Individual preprocessing steps from raw export to model input, each returning a DataFrame for inspection."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskframe.credit import accounts, deliveries, schema, tables
from riskframe.credit.default_model import (
    FEATURES,
    count_age_bands,
    build_age_band_indexer,
)
from riskframe.functions.categories import decode_labels
from riskframe.models.training import build_assembler
from riskframe.operators import cleaning
from riskframe.operators.encoding import index_categories
from riskframe.operators.splits import with_keyless_split, with_split
from riskframe.sources.tables import read_table


def accounts_without_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the export's leading index column, regardless of its name."""
    return cleaning.drop_by_position(tables.read_raw_accounts(spark, data_dir), 0)


def named_delivery_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 24 fields of well-formed CSV lines to column names by position."""
    return deliveries.select_named_fields(tables.read_validated_lines(spark, data_dir))


def accounts_with_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the accounts whose education and marital status are known."""
    return cleaning.drop_unknown_codes(
        tables.read_raw_accounts(spark, data_dir), schema.UNKNOWN_CODES
    )


def complete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the accounts with no null or NaN among their 24 fields."""
    return cleaning.drop_missing(
        tables.read_raw_accounts(spark, data_dir), schema.ACCOUNT_COLUMNS
    )


def labelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every account's sex, marital status and default codes with readable labels."""
    return tables.read_raw_accounts(spark, data_dir).select(
        "id",
        accounts.sex_label("sex").alias("sex_label"),
        decode_labels("marriage", schema.MARRIAGE_LABELS, schema.UNKNOWN_LABEL).alias(
            "marriage_label"
        ),
        decode_labels(
            schema.LABEL_COLUMN, schema.DEFAULT_LABELS, schema.UNKNOWN_LABEL
        ).alias("default_label"),
    )


def account_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to an age band; the band is null for missing or invalid ages."""
    return accounts.enrich_accounts(tables.read_raw_accounts(spark, data_dir)).select(
        "id", "age", "age_group"
    )


def six_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's six bills and six payments; missing monthly values propagate to the total."""
    return accounts.enrich_accounts(tables.read_raw_accounts(spark, data_dir)).select(
        "id", *schema.TOTAL_COLUMNS
    )


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 18 monthly columns into one row per account and month."""
    return accounts.unpivot_monthly_history(
        tables.read_raw_accounts(spark, data_dir), ["id"]
    )


def indexed_bands_and_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each clean account's age band and region by descending frequency."""
    regions = read_table(spark, data_dir, tables.BRANCHES).select(
        "branch_id", "region_name"
    )
    accounts_with_region = tables.read_clean_accounts(spark, data_dir).join(
        regions, "branch_id", "left"
    )
    return index_categories(
        accounts_with_region, ["age_group", "region_name"]
    ).selectExpr(
        "id",
        "age_group",
        "age_group_index",
        "region_name",
        "region_name_index AS region_index",
    )


def numeric_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each model-eligible account's age band with its frequency rank, leaving only numeric columns."""
    return _load_indexed_accounts(spark, data_dir).drop("age_group", "label")


def double_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the existing label column to double, as MLlib expects."""
    return cleaning.cast_columns(
        tables.read_raw_accounts(spark, data_dir), {schema.LABEL_COLUMN: "double"}
    )


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id and 26 features of model-eligible accounts, excluding the label, branch and age band name."""
    return cleaning.select_features(
        _load_indexed_accounts(spark, data_dir),
        [schema.LABEL_COLUMN, "label", "branch_id", "age_group"],
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each model-eligible account's 26 features into an ordered array, returned with its id and label."""
    assembled = build_assembler(FEATURES).transform(
        _load_indexed_accounts(spark, data_dir)
    )
    return assembled.select(
        "id", "label", vector_to_array("features").alias("features")
    )


def account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each account to the training set (about 80%, in three folds) or the test set."""
    return with_split(tables.read_raw_accounts(spark, data_dir).select("id"), "id")


def split_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign clean accounts, without their ids, to the training set (about 80%) or the test set."""
    return with_keyless_split(
        tables.read_clean_accounts(spark, data_dir).select(*schema.ACCOUNT_COLUMNS)
    )


def _load_indexed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    model_accounts = tables.read_model_accounts(spark, data_dir)
    return build_age_band_indexer(count_age_bands(model_accounts)).transform(
        model_accounts
    )
