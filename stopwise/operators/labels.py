"""Repair corrupted or inconsistent area names."""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    least,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from stopwise.functions.columns import ColumnOrName, as_column
from stopwise.workspace import materialize

SECTION_PREFIX = "REGIONAL "

# The Unicode replacement character, which decoders substitute for undecodable input.
REPLACEMENT_CHARACTER = "�"


def recode_labels(
    df: DataFrame, column: str, rules: DataFrame, context: ColumnOrName
) -> DataFrame:
    """Recode ``column`` using a rules table, and add ``changed_by``: the kind of the last rule that changed it.

    A rule (step, kind, old_name, only_in, new_name) matches when the label equals ``old_name`` and ``context`` equals
    ``only_in``; a null in either field is a wildcard. Steps run once each, in order, on the previous step's output.
    If several rules in a step match a row, the one whose new name sorts first is applied.
    """
    rules = materialize(rules.filter(col("new_name").isNotNull()), "rules")
    match_cols = {"old_name": col(column), "only_in": as_column(context)}
    signatures = (
        rules.select(
            "step", *(col(name).isNotNull().alias(name) for name in match_cols)
        )
        .distinct()
        .collect()
    )
    recoded_df = df.withColumn("changed_by", lit(None).cast("string"))
    output_cols = recoded_df.columns
    for step, step_signatures in groupby(sorted(signatures), itemgetter("step")):
        recoded_df = recoded_df.withColumn("_rule", lit(None))
        # Rules that match on the same columns share a single equi-join.
        for signature in step_signatures:
            rule_filters = [
                col(name).isNotNull() == signature[name] for name in match_cols
            ]
            join_keys = [col(name).alias(f"_{name}") for name in match_cols]
            lookup_df = rules.filter(
                reduce(and_, rule_filters, col("step") == step)
            ).groupBy(join_keys)
            join_conditions = [
                col(f"_{name}").eqNullSafe(value if signature[name] else None)
                for name, value in match_cols.items()
            ]
            joined_df = recoded_df.join(
                lookup_df.agg(F.min(struct("new_name", "kind")).alias("_found")),
                join_conditions,
                "left",
            )
            recoded_df = joined_df.select(
                *output_cols, least("_rule", "_found").alias("_rule")
            )
        new_label = coalesce("_rule.new_name", column)
        changed_by = when(
            new_label.eqNullSafe(col(column)), col("changed_by")
        ).otherwise(col("_rule.kind"))
        recoded_df = recoded_df.withColumns(
            {column: new_label, "changed_by": changed_by}
        ).drop("_rule")
    return recoded_df


def repair_labels(
    df: DataFrame, column: str, official_names: DataFrame, prefix: str = SECTION_PREFIX
) -> DataFrame:
    """Match ``column`` against a one-column table of official names; add ``candidates`` and ``repaired_name``.

    Labels are trimmed, upper-cased and prefixed with ``prefix`` if needed. Each replacement character acts as a
    single-character wildcard. A label is replaced only if exactly one official name matches.

    Each distinct corruption pattern is applied as a mask to the official names of the same length. This allows
    an equi-join instead of comparing every label with every name.
    """
    upper = F.upper(trim(column))
    normalized_label = when(upper.startswith(prefix), upper).otherwise(
        concat(lit(prefix), upper)
    )
    normalized_df = df.withColumn("_tidy", normalized_label).withColumn(
        "_damage", regexp_replace("_tidy", f"[^{REPLACEMENT_CHARACTER}]", ".")
    )
    patterns = normalized_df.select(
        "_damage", length("_damage").alias("_length")
    ).distinct()
    names = (
        official_names.toDF("_official")
        .distinct()
        .withColumn("_length", length("_official"))
    )
    masked_chars = zip_with(
        split("_official", ""),
        split("_damage", ""),
        lambda char, mask_char: when(
            mask_char == REPLACEMENT_CHARACTER, mask_char
        ).otherwise(char),
    )
    matches = (
        names.join(patterns, "_length")
        .groupBy("_damage", array_join(masked_chars, "").alias("_tidy"))
        .agg(
            count("*").cast("int").alias("_matches"),
            F.min("_official").alias("_official"),
        )
    )
    return normalized_df.join(matches, ["_damage", "_tidy"], "left").select(
        *df.columns,
        zeroifnull("_matches").alias("candidates"),
        when(col("_matches") == 1, col("_official"))
        .otherwise(col(column))
        .alias("repaired_name"),
    )
