"""Data quality checks for the allow lists and dictionaries that control which tags are exported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tagflow.functions.numbers import try_float
from tagflow.functions.text import (
    blank_to_null,
    loose_key,
    tag_from_formula,
    unit_from_formula,
)
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.sheets import SHEET_KEYS, SheetMerge
from tagflow.session import checkpoint


def audit_values(history: DataFrame) -> DataFrame:
    """Count each tag's null, numeric and non-numeric values and find its most frequent text."""
    raw, number, text, row_count = (
        col(name) for name in ("raw_value", "number", "text", "rows")
    )
    # A tag's numeric values all fall into one group, so only distinct text values are shuffled.
    value_groups = (
        history.withColumn("number", try_float(raw))
        .groupBy("tag", when(number.isNull(), raw).alias("text"))
        .agg(
            count("*").alias("rows"),
            count(number).alias("number_rows"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    text_rows = F.sum(when(text.isNotNull(), row_count).otherwise(0))
    return value_groups.groupBy("tag").agg(
        F.sum(row_count).alias("row_count"),
        (F.sum(row_count) - F.sum("number_rows") - text_rows).alias("null_rows"),
        F.sum("number_rows").alias("number_rows"),
        text_rows.alias("text_rows"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        min_by(text, when(text.isNotNull(), struct(-row_count, text))).alias(
            "top_text"
        ),
    )


def audit_allow_list(tag_list: DataFrame, history: DataFrame) -> DataFrame:
    """Count the allow list entries and history rows for every tag in either input.

    For a listed tag without history, ``likely_tag`` suggests a recorded tag that differs only in
    case or surrounding spaces.
    """
    history_stats = checkpoint(
        history.groupBy("tag").agg(
            count("*").alias("row_count"), F.max("ts").alias("last_ts")
        )
    )
    list_counts = (
        tag_list.dropna(subset="tag")
        .groupBy("tag")
        .agg(count("*").alias("times_listed"))
    )
    tags = _with_normalized_match(
        list_counts.join(history_stats, "tag", "full"),
        "tag",
        history_stats.select("tag"),
    )
    return tags.select(
        "tag",
        zeroifnull("times_listed").alias("times_listed"),
        zeroifnull("row_count").alias("row_count"),
        "last_ts",
        when(col("row_count").isNull(), col("lookalike")).alias("likely_tag"),
    )


def audit_dictionary(dictionary: DataFrame, readings: DataFrame) -> DataFrame:
    """Report potential export problems for every tag in the dictionary or the readings.

    Covers missing dictionary rows or readings, flagged rows without a usable formula, multiple long
    names, and export name collisions with another tag (``shared_name``).
    """
    is_flagged = col("for_export") == 1
    entries = dictionary.dropna(subset="tag").withColumn(
        "long_name", when(is_flagged, blank_to_null(tag_from_formula(col("formula"))))
    )
    name_collisions = (
        entries.groupBy("long_name")
        .agg((F.min("tag") != F.max("tag")).alias("shared"))
        .where("shared")
    )
    count_exprs = {
        "dictionary_rows": count("*"),
        "flagged_rows": count_if(is_flagged),
        "unusable_rows": count_if(is_flagged & col("long_name").isNull()),
        "long_names": count_distinct("long_name"),
    }
    dictionary_stats = (
        entries.join(broadcast_if_small(name_collisions), "long_name", "left")
        .groupBy("tag")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("shared").alias("shared"),
        )
    )
    reading_counts = readings.groupBy("tag").agg(count("*").alias("readings"))
    return reading_counts.join(dictionary_stats, "tag", "full").select(
        "tag",
        *(zeroifnull(name).alias(name) for name in ("readings", *count_exprs)),
        col("shared").isNotNull().alias("shared_name"),
    )


def find_unmatched_types(sheet_rows: DataFrame, merge: SheetMerge) -> DataFrame:
    """Find join keys of flagged sheet rows that the merge drops for lack of a lookup match."""
    lookup_keys = merge.lookup.rows.select(col("key").alias("block_type"))
    unmatched = (
        merge.flagged(sheet_rows)
        .dropna(subset="sheet_key")
        .groupBy(col("sheet_key").alias("block_type"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(*SHEET_KEYS).alias("sheet_count"),
        )
        .join(lookup_keys, "block_type", "left_anti")
    )
    with_suggestions = _with_normalized_match(unmatched, "block_type", lookup_keys)
    return with_suggestions.withColumnRenamed("lookalike", "likely_type")


def get_plant_units(dictionary: DataFrame) -> DataFrame:
    """Map each ``tag`` to its ``plant_unit``, taking the minimum if its formulas name several."""
    tag_units = dictionary.select(
        "tag", unit_from_formula(col("formula")).alias("plant_unit")
    )
    return (
        tag_units.dropna().groupBy("tag").agg(F.min("plant_unit").alias("plant_unit"))
    )


def _with_normalized_match(
    df: DataFrame, key_col: str, reference: DataFrame
) -> DataFrame:
    """Add ``lookalike``: the smallest matching reference key, ignoring case and outer spaces."""
    lookup = reference.groupBy(loose_key(col(key_col)).alias("loose")).agg(
        F.min(key_col).alias("lookalike")
    )
    return df.join(lookup, loose_key(col(key_col)) == col("loose"), "left").drop(
        "loose"
    )
