"""Rejected row metrics by cleaning rule and by source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import percent
from farelake.operators.cleaning import (
    DEFAULT_RULES,
    REJECT_RULE,
    CleaningRules,
    checks,
    first_failed_rule,
)
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.measures import coalesce_zero
from farelake.schema import DATE, VENDOR


def _count_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col("count"))))


def count_failures_per_rule(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only that rule.

    `failed_only` is the number of rows that relaxing that rule alone would recover. Rows are
    grouped by a bitmask of their failed rules, so each rule is evaluated once per row.
    """
    rule_bits = {name: 1 << position for position, name in enumerate(checks(rules))}
    failure_mask = sum(
        F.when(check, 0).otherwise(rule_bits[name])
        for name, check in checks(rules).items()
    )
    mask_counts = raw.groupBy(failure_mask.alias("failed")).count()

    mask = F.col("failed")
    rule_stats = (
        F.struct(
            F.lit(bit.bit_length()).alias("rule_no"),
            F.lit(name).alias("rule_name"),
            _count_where(mask.bitwiseAND(bit) != 0).alias("failed_any"),
            _count_where(mask % (2 * bit) == bit).alias("failed_first"),
            _count_where(mask == bit).alias("failed_only"),
        )
        for name, bit in rule_bits.items()
    )
    return mask_counts.agg(F.array(*rule_stats).alias("rules")).select(
        F.inline("rules")
    )


def rejects_per_vendor_day(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the reject rate and most frequent reject rule per vendor and pickup date.

    Each rejected row is attributed to the first rule it fails. Ties go to the earlier rule.
    """
    tagged_df = with_pickup_date(raw).withColumn(REJECT_RULE, first_failed_rule(rules))
    rule_counts = tagged_df.groupBy(VENDOR, DATE, REJECT_RULE).count()

    is_rejected = F.col(REJECT_RULE).isNotNull()
    rule_no = F.array_position(F.lit(list(checks(rules))), F.col(REJECT_RULE))
    return rule_counts.groupBy(VENDOR, DATE).agg(
        F.sum("count").alias("n_rows"),
        _count_where(is_rejected).alias("n_rejected"),
        percent(_count_where(is_rejected), F.sum("count")).alias("reject_pct"),
        F.max_by(REJECT_RULE, F.struct(is_rejected, "count", -rule_no)).alias(
            "top_rule"
        ),
    )
