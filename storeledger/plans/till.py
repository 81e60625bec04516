"""Till exports: typing, quarantine, the NDS receipt-line table and receipts.

The flow is declarative end to end: the raw text columns are typed with
built-in expressions, checked against the quality rules, and the good
lines are deduplicated per sales-line id by a hash aggregate.  Nothing
here runs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import parse
from storeledger.operators.dedupe import keep_first
from storeledger.operators.quality import ERROR, WARNING, Rule, check_rows, quality_report, split_by_rules
from storeledger.operators.quantiles import exact_median_decimal
from storeledger.sources.incoming import read_incoming

# Payment types accepted in the normalized store; anything else becomes NULL.
PAYMENT_TYPES = ("card", "cash", "sbp", "gift")

# Typed columns of a till line, in output order.
TYPED_COLUMNS = [
    "export_file", "line_no", "line_uuid", "receipt_id", "line_seq", "sold_at", "shop_code",
    "card_no", "sku", "quantity", "unit_price", "discount_pct", "line_total", "vat_rate",
    "payment_type",
]
# Columns whose cast can fail, in the order failures are listed.
CASTS = ["line_seq", "sold_at", "card_no", "quantity", "unit_price", "discount_pct", "line_total", "vat_rate"]

SALES_LINE_COLUMNS = [
    "line_uuid", "receipt_id", "line_seq", "sold_at", "shop_code", "card_no", "sku", "quantity",
    "unit_price", "discount_pct", "line_total", "vat_rate", "payment_type", "export_file",
]


def _typed(till: DataFrame) -> DataFrame:
    """Raw columns plus ``t_<name>`` typed values and ``e_<name>`` cast failures.

    The typed values are one projection and the failure flags the next, so
    every parse runs once per row.
    """
    parsers = {
        "line_seq": parse.int_value(F.col("line_seq")),
        "sold_at": parse.sold_at_value(F.col("sold_at")),
        "card_no": parse.card_value(F.col("card_no")),
        "quantity": parse.decimal_value(F.col("quantity"), 12, 3),
        "unit_price": parse.decimal_value(F.col("unit_price"), 18, 2),
        "discount_pct": parse.int_value(F.col("discount_pct")),
        "line_total": parse.decimal_value(F.col("line_total"), 18, 2),
        "vat_rate": parse.decimal_value(F.col("vat_rate"), 4, 2),
    }
    parsed = F.col("bad_line").isNull()
    typed = {f"t_{name}": F.when(parsed, value) for name, value in parsers.items()}
    typed["t_shop_code"] = F.when(parsed, F.upper(F.trim("shop_code")))
    typed["t_payment_type"] = F.when(parsed, F.lower(F.trim("payment_type")))
    flags = {f"e_{name}": parsed & parse.cast_failed(F.col(name), F.col(f"t_{name}")) for name in parsers}
    return till.withColumns(typed).withColumns(flags)


def _cast_errors() -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(f"e_{c}"), F.lit(c)) for c in CASTS]))


def _typed_select() -> list[F.Column]:
    out = []
    for c in TYPED_COLUMNS:
        if c in CASTS or c in ("shop_code", "payment_type"):
            out.append(F.col(f"t_{c}").alias(c))
        else:
            out.append(F.col(c))
    return out


def cast_lines(till: DataFrame) -> DataFrame:
    """Typed till lines, repeats kept, with ``cast_errors`` listing failed columns."""
    return _typed(till).select(*_typed_select(), _cast_errors().alias("cast_errors"))


def quarantine_rules(shop_known: F.Column) -> list[Rule]:
    """Error rules that send a till line to quarantine, in reporting order."""
    parsed = F.col("bad_line").isNull()
    return [
        Rule("parsed", ERROR, ~parsed),
        Rule("uuid_present", ERROR, F.col("line_uuid").isNull(), parsed),
        Rule("sold_at_valid", ERROR, F.col("t_sold_at").isNull(), parsed),
        Rule("quantity_valid", ERROR, F.col("t_quantity").isNull(), parsed),
        Rule("unit_price_valid", ERROR, F.col("t_unit_price").isNull(), parsed),
        Rule("line_total_valid", ERROR, F.col("t_line_total").isNull(), parsed),
        Rule("shop_known", ERROR, ~shop_known, parsed),
        Rule("sku_present", ERROR, F.col("sku").isNull(), parsed),
    ]


def _with_shop_known(typed: DataFrame, shops: DataFrame) -> DataFrame:
    known = shops.select(F.col("shop_code").alias("_known_shop")).distinct()
    return typed.join(known, typed.t_shop_code == known._known_shop, "left")


def classify(till: DataFrame, shops: DataFrame) -> DataFrame:
    """Typed lines with ``failed_rules`` and ``side``; one row per input row."""
    typed = _with_shop_known(_typed(till), shops)
    return split_by_rules(typed, quarantine_rules(F.col("_known_shop").isNotNull()))


def quarantine_lines(till: DataFrame, shops: DataFrame) -> DataFrame:
    """export_file, line_no, line_uuid, side and failed_rules of every till line."""
    return classify(till, shops).select("export_file", "line_no", "line_uuid", "side", "failed_rules")


def good_lines(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed good lines, repeats kept, payment types outside the accepted set NULL.

    ``keep`` names extra columns of ``classified`` to carry along.
    """
    pay = F.col("payment_type")
    return (
        classified.where(F.col("side") == "good")
        .select(*_typed_select(), *keep)
        .withColumn("payment_type", F.when(pay.isin(*PAYMENT_TYPES), pay))
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line_uuid: the one with the smallest export_file, then line_no.

    Few lines are sent twice, so looking for repeats before the shuffle would
    sort, and on large files spill, every row for nothing.
    """
    return keep_first(lines.repartition("line_uuid"), ["line_uuid"], ["export_file", "line_no"])


def sales_lines_from(till: DataFrame, shops: DataFrame) -> DataFrame:
    """The NDS receipt-line rows: good, typed, one per line_uuid."""
    return dedupe_lines(good_lines(classify(till, shops))).select(*SALES_LINE_COLUMNS)


def receipts_from(lines: DataFrame) -> DataFrame:
    """One header row per receipt from its sales lines.

    Each header attribute takes the smallest non-NULL value of its lines;
    ``conflicts`` names the attributes with more than one distinct non-NULL
    value, detected as min != max, so no distinct aggregation is needed.
    """
    attrs = ["shop_code", "sold_at", "card_no", "payment_type"]
    aggs = []
    for a in attrs:
        aggs += [F.min(a).alias(a), F.max(a).alias(f"_max_{a}")]
    grouped = lines.groupBy("receipt_id").agg(
        *aggs,
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sum("line_total").cast("decimal(18,2)").alias("receipt_total"),
    )
    conflicts = F.array_compact(
        F.array(*[F.when(F.col(a) != F.col(f"_max_{a}"), F.lit(a)) for a in attrs])
    )
    return grouped.select("receipt_id", *attrs, "n_lines", "receipt_total", conflicts.alias("conflicts"))


def gate_rules(catalog_skus: F.Column) -> list[Rule]:
    """Quarantine rules plus the warnings reported by the quality gate."""
    parsed = F.col("bad_line").isNull()
    expected = F.col("t_quantity") * F.col("t_unit_price") * (100 - F.col("t_discount_pct")) / 100
    all_valid = (
        F.col("t_quantity").isNotNull() & F.col("t_unit_price").isNotNull()
        & F.col("t_line_total").isNotNull() & F.col("t_discount_pct").isNotNull()
    )
    return [
        *quarantine_rules(F.col("_known_shop").isNotNull()),
        Rule("sku_in_catalog", WARNING, ~catalog_skus, parsed & F.col("sku").isNotNull()),
        Rule("card_format", WARNING, ~parse.is_card_number(F.col("card_no")), parsed & F.col("card_no").isNotNull()),
        Rule("total_consistent", WARNING, F.abs(F.col("t_line_total") - expected) > F.lit(0.01), parsed & all_valid),
    ]


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def cast_till_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the text columns of the till lines, listing the casts that failed."""
    return cast_lines(read_incoming(spark, source_dir, "till_lines"))


def dedupe_till_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop repeated till lines: one row per line_uuid, the earliest by file and line."""
    till = read_incoming(spark, source_dir, "till_lines")
    return dedupe_lines(till.where(F.col("line_uuid").isNotNull()))


def quarantine_till_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split till lines into good and bad, with the failed rules of bad rows."""
    return quarantine_lines(read_incoming(spark, source_dir, "till_lines"), read_incoming(spark, source_dir, "shops"))


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The NDS receipt-line table computed from the raw exports."""
    return sales_lines_from(read_incoming(spark, source_dir, "till_lines"), read_incoming(spark, source_dir, "shops"))


def nds_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One header row per receipt, reporting header attributes whose lines disagree."""
    return receipts_from(sales_lines(spark, source_dir))


def check_till_lines(spark: SparkSession, source_dir: str, batch: F.Column | None = None) -> DataFrame:
    """Checked and failed till lines per rule of the quality gate, also per ``batch`` if given."""
    till = read_incoming(spark, source_dir, "till_lines")
    shops = read_incoming(spark, source_dir, "shops")
    skus = read_incoming(spark, source_dir, "product_catalog").select(F.col("sku").alias("_cat_sku")).distinct()
    typed = _with_shop_known(_typed(till), shops)
    typed = typed.join(skus, typed.sku == skus._cat_sku, "left")
    return check_rows(typed, "till_lines", gate_rules(F.col("_cat_sku").isNotNull()), batch)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All till-line rules in one pass, with pass rates and the stop verdict."""
    return quality_report(check_till_lines(spark, source_dir))


def quality_by_export_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rejected lines per export file and the rule failed most often."""
    till = read_incoming(spark, source_dir, "till_lines").dropDuplicates(["export_file", "line_no"])
    q = quarantine_lines(till, read_incoming(spark, source_dir, "shops"))
    per_file = q.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("side") == "bad").alias("n_bad")
    )
    rule_counts = (
        q.where(F.col("side") == "bad").select("export_file", F.explode("failed_rules").alias("rule"))
        .groupBy("export_file", "rule").count()
        .groupBy("export_file")
        .agg(F.min_by("rule", F.struct(-F.col("count"), F.col("rule"))).alias("top_rule"))
    )
    return per_file.join(rule_counts, "export_file", "left").select(
        "export_file", "n_rows", "n_bad",
        (F.col("n_bad") / F.col("n_rows")).cast("double").alias("bad_rate"),
        "top_rule",
    )


def fill_missing_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing unit prices with the sku's median price and missing payment types."""
    lines = cast_lines(read_incoming(spark, source_dir, "till_lines").where(F.col("bad_line").isNull()))
    med = exact_median_decimal(lines, "sku", "unit_price")
    filled = lines.join(med, "sku", "left")
    price = F.coalesce(F.col("unit_price"), F.col("_median"))
    return filled.select(
        "export_file", "line_no", "sku",
        price.cast("decimal(18,2)").alias("unit_price"),
        F.coalesce(F.col("payment_type"), F.lit("unknown")).alias("payment_type"),
        (F.col("unit_price").isNull() & F.col("_median").isNotNull()).alias("unit_price_filled"),
    )
