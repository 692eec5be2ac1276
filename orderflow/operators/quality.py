"""Data-quality diagnosis: rule counts, offending rows and spelling profiles.

All counters of one query are fused into a single aggregate, so a table is
scanned once however many rules are checked, and Spark combines partial
counts on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.rounding import round_ratio
from orderflow.functions.rules import (
    broken_rules, default_rules, is_missing, is_non_positive, is_out_of_order, rule_hits,
)
from orderflow.functions.dates import month_start


def missing_count(df: DataFrame, col: str = "region") -> DataFrame:
    """Rows whose ``col`` is NULL or empty: ``rows_missing_region``."""
    return df.agg(F.count_if(is_missing(col)).alias("rows_missing_region"))


def invalid_value_counts(df: DataFrame, amount: str = "amount", price: str = "unit_price") -> DataFrame:
    """Rows with a zero or negative amount, and rows with a price of exactly zero.

    The two counts are independent and may overlap; NULLs count in neither.
    """
    return df.agg(
        F.count_if(is_non_positive(amount)).alias("bad_amount_rows"),
        F.count_if(F.col(price) == F.lit(0)).alias("zero_price_rows"),
    )


def out_of_order_rows(df: DataFrame, key: str = "order_id", earlier: str = "order_date",
                      later: str = "ship_date") -> DataFrame:
    """Rows where ``later`` is strictly before ``earlier``; copies are kept."""
    return df.where(is_out_of_order(earlier, later)).select(key, earlier, later)


def spelling_profile(df: DataFrame, col: str = "category") -> DataFrame:
    """Every raw spelling of ``col`` with its row count, case variants adjacent."""
    return (df.groupBy(F.col(col).alias("raw_category"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.lower("raw_category").asc_nulls_first(), F.col("raw_category").asc_nulls_first()))


def quality_scorecard(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """One row: ``total_rows`` and the hit count of every rule, in one scan."""
    rules = rules or default_rules()
    return df.agg(F.count(F.lit(1)).alias("total_rows"), *rule_hits(rules))


def issue_total(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Sum of the rule hit counts: a row breaking two rules adds 2."""
    rules = rules or default_rules()
    total = sum((F.count_if(p) for p in rules.values()), F.lit(0).cast("long"))
    return df.agg(total.cast("long").alias("data_quality_issues"))


def diagnose_rows(df: DataFrame, key: str = "order_id", rules: dict[str, Column] | None = None) -> DataFrame:
    """One row per record and rule it breaks: ``(key, issue)``."""
    rules = rules or default_rules()
    return (df.select(F.col(key), F.explode(broken_rules(rules)).alias("issue")))


def with_issues(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Every row with ``issues``: the names of the rules it breaks, empty if clean."""
    rules = rules or default_rules()
    return df.withColumn("issues", broken_rules(rules))


def clean_row_rate(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows breaking no rule, and their share of all rows in percent."""
    rules = rules or default_rules()
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(~_any(rules.values())).alias("clean_rows"))
    return agg.withColumn("clean_pct", round_ratio(F.col("clean_rows"), F.col("total_rows"), 100.0))


def _any(preds) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def spelling_conflicts(df: DataFrame, col: str = "category") -> DataFrame:
    """Names written in more than one way once case is ignored.

    Spellings are first counted per raw value, so the second grouping sees
    one small row per spelling rather than every order row.
    """
    per_spelling = (df.where(F.col(col).isNotNull())
                    .groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy(F.lower("raw").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sum("n").alias("rows"),
                 F.array_sort(F.collect_list("raw")).alias("variants"))
            .where(F.col("n_variants") > 1))


def quality_scorecard_by(df: DataFrame, by: list[Column], rules: dict[str, Column] | None = None) -> DataFrame:
    """``quality_scorecard`` per group of ``by``."""
    rules = rules or default_rules()
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_rows"), *rule_hits(rules))


def monthly_quality_scorecard(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Rule hits per calendar month of ``date_col``; NULL dates form one group."""
    return quality_scorecard_by(df, [month_start(date_col).alias("month")])


def customer_quality_scorecard(df: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Rule hits and clean share per customer; partial counts absorb a hot customer."""
    rules = default_rules()
    out = df.groupBy(customer).agg(
        F.count(F.lit(1)).alias("total_rows"), *rule_hits(rules),
        F.count_if(~_any(rules.values())).alias("_clean"))
    return (out.withColumn("clean_pct", round_ratio(F.col("_clean"), F.col("total_rows"), 100.0))
            .drop("_clean"))


def quality_by_source_system(df: DataFrame, system: str = "source_system", key: str = "order_id") -> DataFrame:
    """Rows, rule hits and repeated keys per source system, in one shuffle chain.

    Rows are first counted per (system, key), which also pre-sums the rule
    hits; the second step rolls those small partial rows up per system.
    """
    rules = default_rules()
    per_key = df.groupBy(system, key).agg(F.count(F.lit(1)).alias("_rows"), *rule_hits(rules))
    return per_key.groupBy(system).agg(
        F.sum("_rows").alias("total_rows"),
        *[F.sum(name).alias(name) for name in rules],
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("duplicate_keys"),
    )


# Process-order checks between milestone pairs: (name, earlier, later).
SEQUENCE_CHECKS = [
    ("approval_before_order", "order_date", "approval_date"),
    ("ship_before_approval", "approval_date", "ship_date"),
    ("invoice_before_ship", "ship_date", "invoice_date"),
    ("ship_before_order", "order_date", "ship_date"),
]


def milestone_sequence_violations(df: DataFrame, checks=SEQUENCE_CHECKS) -> DataFrame:
    """One row per check with the rows whose later milestone precedes the earlier."""
    counts = df.agg(*[F.count_if(is_out_of_order(e, l)).alias(n) for n, e, l in checks])
    pairs = ", ".join(f"'{n}', `{n}`" for n, _, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, rows)")


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL cells, empty strings and exact distinct values.

    Columns are unpivoted to (column, value) and counted per value first, so
    the distinct count never holds a column's values in one task; a frequent
    value collapses into one partial row per task before the shuffle.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("v"))
        for i, c in enumerate(cols)])).alias("cell")).select("cell.pos", "cell.v")
    per_value = long.groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n"))
    empties_pos = [i for i, c in enumerate(cols) if c in string_cols]
    per_col = per_value.groupBy("pos").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when((F.col("v") == "") & F.col("pos").isin(empties_pos), F.col("n"))),
                   F.lit(0)).alias("empties"),
        F.count("v").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(cols)], "pos int, column_name string")
    # per_col has one row per column at most, so broadcasting it is bounded.
    out = names.join(F.broadcast(per_col), "pos", "left").orderBy("pos")
    return out.select(
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("empties", F.lit(0)).cast("long").alias("empties"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def amount_mismatch_rows(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows whose booked amount differs from quantity times unit price, with the kind of error.

    ``kind`` is ``sign`` when the amount is the negated product, ``zeroed`` when
    it is zero but the product is not, and ``other`` for any other difference.
    Rows missing any of the three values are not compared.
    """
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    amount = F.col("amount").cast("decimal(38,2)")
    kind = (F.when((amount == -expected) & (expected != 0), F.lit("sign"))
            .when((amount == 0) & (expected != 0), F.lit("zeroed"))
            .otherwise(F.lit("other")))
    return (df.where(amount != expected)
            .select(key, "source_system", "quantity", "unit_price", "amount",
                    expected.alias("expected_amount"), (amount - expected).alias("difference"),
                    kind.alias("kind")))


def key_space_collisions(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys that differ exactly but are the same once surrounding spaces are trimmed.

    Keys are first counted per raw value, so the second grouping sees one
    row per spelling of a key; the variant list holds a key's spellings only.
    """
    per_raw = (df.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("raw")).agg(F.count(F.lit(1)).alias("n")))
    return (per_raw.groupBy(F.trim("raw").alias("trimmed_key"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
                 F.array_sort(F.collect_list("raw")).alias("spellings"))
            .where(F.col("variants") > 1))
