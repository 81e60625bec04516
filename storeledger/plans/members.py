"""The loyalty-member register: cleaning, checks, snapshot diffs and type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import parse
from storeledger.functions.digest import row_digest
from storeledger.functions.text import NULL_TOKENS, clean_token, title_words
from storeledger.functions.time import month_start
from storeledger.operators.history import diff_consecutive, fold_history
from storeledger.operators.keys import assign_keys
from storeledger.operators.quality import ERROR, WARNING, Rule, check_rows, quality_report
from storeledger.plans import till
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse

TRACKED = ["tier", "city", "email"]
MEMBER_ATTRIBUTES = ["full_name", "gender", "birth_date", "city", "tier", "email", "phone", "signup_date", "marketing_opt_in"]
# Loyalty tiers from lowest to highest.
TIER_ORDER = ["basic", "silver", "gold", "platinum"]
GENDERS = ["M", "F"]
EMAIL_PATTERN = r"^[^@]+@[^@]*\.[^@]*$"


def tracked_values(df: DataFrame) -> DataFrame:
    """Replaces tier, city and email by their cleaned tracked form."""
    return df.withColumns({
        "tier": clean_token(F.col("tier"), "lower"),
        "city": clean_token(F.col("city"), None, NULL_TOKENS),
        "email": clean_token(F.col("email"), "lower", [""]),
    })


def clean_members_from(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned register rows, repeats kept, with the ``keep`` columns unchanged; cleaning twice changes nothing."""
    cleaned = tracked_values(snapshots).withColumns({
        "full_name": title_words(F.col("full_name")),
        "gender": clean_token(F.col("gender"), "upper", [""]),
        "_birth": parse.date_value(F.col("birth_date")),
    })
    failed = parse.cast_failed(F.col("birth_date"), F.col("_birth"))
    return cleaned.select(
        "snapshot_date", "card_no", "full_name", "gender", F.col("_birth").alias("birth_date"), "city", "tier", "email",
        F.array_compact(F.array(F.when(failed, F.lit("birth_date")))).alias("cast_errors"), *keep,
    )


def member_states(snapshots: DataFrame) -> DataFrame:
    """One tracked row per (snapshot_date, card_no).

    Repeated rows count once; conflicting rows resolve to the smallest
    (tier, city, email) with NULLs last.
    """
    t = tracked_values(snapshots).select("snapshot_date", "card_no", *TRACKED)
    order = F.struct(*[x for c in TRACKED for x in (F.col(c).isNull(), F.col(c))])
    return t.groupBy("snapshot_date", "card_no").agg(F.min_by(F.struct(*TRACKED), order).alias("v")).select(
        "snapshot_date", "card_no", *[F.col(f"v.{c}").alias(c) for c in TRACKED]
    )


def member_table_from(snapshots: DataFrame) -> DataFrame:
    """Each card's latest cleaned register row with the first and last snapshot that hold it.

    Of differing rows in one snapshot the smallest (tier, city, email) is
    used, then the smallest of the other attributes, NULLs last.
    """
    rows = clean_members_from(snapshots, ("phone", "signup_date", "marketing_opt_in"))
    return merge_members(rows.withColumns({"first_seen": F.col("snapshot_date"), "last_seen": F.col("snapshot_date")}))


def merge_members(rows: DataFrame) -> DataFrame:
    """One row per card out of member rows that each cover ``first_seen`` to ``last_seen``.

    Merging is associative, so snapshots may be applied in any order or twice.
    """
    rest = [c for c in MEMBER_ATTRIBUTES if c not in TRACKED]
    order = F.struct(
        (-F.unix_date("last_seen")).alias("age"),
        *[x for c in [*TRACKED, *rest] for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))],
    )
    merged = rows.groupBy("card_no").agg(
        F.min_by(F.struct(*MEMBER_ATTRIBUTES), order).alias("v"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    return merged.select("card_no", "v.*", "first_seen", "last_seen")


def member_history_from(snapshots: DataFrame) -> DataFrame:
    """Type-2 member versions from all full snapshots."""
    h = fold_history(member_states(snapshots), "card_no", "snapshot_date", TRACKED)
    return h.select("card_no", "valid_from", "valid_to", "is_current", *TRACKED)


def dim_member_from(history: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The member dimension: history versions with member_sk, plus the unknown member -1, which has no card."""
    current = existing.where(F.col("member_sk") >= 0) if existing is not None else None
    keys = assign_keys(history, ["card_no", "valid_from"], "member_sk", current).drop("is_new")
    dim = history.join(keys, ["card_no", "valid_from"])
    unknown = dim.sparkSession.createDataFrame([(None, -1)], "card_no string, member_sk bigint")
    cols = ["member_sk", "card_no", "valid_from", "valid_to", "is_current", *TRACKED]
    return dim.select(*cols).unionByName(unknown, allowMissingColumns=True).select(*cols)


def version_at(lines: DataFrame, history: DataFrame, at: str, in_place: bool = False) -> DataFrame:
    """Left-joins each line to the history version of its card valid on date column ``at``.

    An equi-join on card_no with a range condition; versions never overlap,
    so each line matches at most one.  Lines without a card cannot match
    and skip the join: shuffled on a NULL key they would all land in one
    task.  History columns come prefixed ``h_``.  With ``in_place`` the
    history goes to every task instead, and no line is shuffled.
    """
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in history.columns])
    if in_place:
        valid = (lines.card_no == h.h_card_no) & (h.h_valid_from <= lines[at]) & (lines[at] < h.h_valid_to)
        return lines.join(F.broadcast(h), valid, "left")
    carded = lines.where(F.col("card_no").isNotNull())
    cond = (carded.card_no == h.h_card_no) & (h.h_valid_from <= carded[at]) & (carded[at] < h.h_valid_to)
    matched = carded.join(h, cond, "left")
    blank = lines.where(F.col("card_no").isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f"h_{f.name}") for f in history.schema.fields]
    )
    return matched.unionByName(blank)


def member_rules() -> list[Rule]:
    """Register row checks: errors stop a load, warnings are reported."""
    _, birth_failed = parse.parse_date(F.col("birth_date"))
    return [
        Rule("card_format", ERROR, ~F.coalesce(F.col("card_no").rlike(r"^[0-9]{16}$"), F.lit(False))),
        Rule("tier_allowed", ERROR, ~F.lower(F.trim("tier")).isin(*TIER_ORDER), F.col("tier").isNotNull()),
        Rule("city_present", WARNING, F.coalesce(F.trim("city").isin(*NULL_TOKENS), F.lit(True))),
        Rule("gender_allowed", WARNING, ~F.upper(F.trim("gender")).isin(*GENDERS), F.col("gender").isNotNull()),
        Rule("email_pattern", WARNING, ~F.col("email").rlike(EMAIL_PATTERN), F.col("email").isNotNull()),
        Rule("birth_date_valid", WARNING, birth_failed, F.col("birth_date").isNotNull()),
        Rule("signup_before_snapshot", ERROR, F.col("signup_date") > F.col("snapshot_date"),
             F.col("signup_date").isNotNull() & F.col("snapshot_date").isNotNull()),
    ]


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_incoming(spark, source_dir, "member_snapshots")


def clean_member_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean register text and type birth dates."""
    return clean_members_from(_snapshots(spark, source_dir))


def member_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stable digest of each register row's tracked attributes."""
    t = tracked_values(_snapshots(spark, source_dir))
    return t.select("snapshot_date", "card_no", row_digest(*[F.col(c) for c in TRACKED]).alias("row_hash"))


def member_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register rows against not-null, allowed-value, pattern and cross-column rules."""
    return quality_report(check_rows(_snapshots(spark, source_dir), "member_snapshots", member_rules()))


def diff_member_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card between consecutive snapshots: inserted, updated, deleted or unchanged."""
    d = diff_consecutive(member_states(_snapshots(spark, source_dir)), "card_no", "snapshot_date", TRACKED)
    return d.select("from_date", "to_date", "card_no", "change")


def member_churn_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joining, leaving, changing and tier moves per snapshot."""
    d = diff_consecutive(member_states(_snapshots(spark, source_dir)), "card_no", "snapshot_date", TRACKED)
    rank = {t: i for i, t in enumerate(TIER_ORDER)}
    mapping = F.create_map(*[x for t, i in rank.items() for x in (F.lit(t), F.lit(i))])
    old, new = mapping[F.col("old_tier")], mapping[F.col("new_tier")]
    upd = F.col("change") == "updated"
    return d.groupBy("to_date").agg(
        *[F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("inserted", "updated", "deleted", "unchanged")],
        F.count_if(upd & (new > old)).alias("n_tier_up"),
        F.count_if(upd & (new < old)).alias("n_tier_down"),
    )


def load_nds_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the normalized member table snapshot by snapshot and return it with who is still registered."""
    wh = Warehouse(spark, new_work_dir(spark, "members"))
    snapshots = _snapshots(spark, source_dir)
    stored = None
    # One date per delivered register; each version of the table is a new folder.
    for (date,) in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        new = member_table_from(snapshots.where(F.col("snapshot_date") == date))
        wh.write(new if stored is None else merge_members(stored.unionByName(new)), "nds", f"members/{date}")
        stored = wh.read("nds", f"members/{date}")
    if stored is None:
        stored = member_table_from(snapshots)
    newest = stored.select(F.max("last_seen")).scalar()
    return stored.withColumn("is_active", F.col("last_seen") == newest)


def load_member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 member history from all register snapshots."""
    return member_history_from(_snapshots(spark, source_dir))


def member_tier_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carded sales line with the member version valid on its sale date."""
    lines = till.sales_lines(spark, source_dir).where(F.col("card_no").isNotNull()).withColumn("sale_date", F.to_date("sold_at"))
    j = version_at(lines, load_member_history(spark, source_dir), "sale_date")
    return j.select(
        "line_uuid", "card_no", "sale_date", F.col("h_tier").alias("tier"), F.col("h_city").alias("city"),
        F.col("h_valid_from").isNotNull().alias("resolved"),
    )


def mart_member_tier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by the loyalty tier valid on each sale date."""
    lines = till.sales_lines(spark, source_dir).withColumn("sale_date", F.to_date("sold_at"))
    j = version_at(lines, load_member_history(spark, source_dir), "sale_date")
    tier = (
        F.when(F.col("card_no").isNull(), F.lit("no_card"))
        .when(F.col("h_valid_from").isNull(), F.lit("unresolved"))
        .otherwise(F.col("h_tier"))
    )
    return j.groupBy(month_start(F.col("sale_date")).alias("sale_month"), tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.count_distinct("card_no").alias("n_members"),
        F.sum("line_total").cast("decimal(28,2)").alias("revenue"),
    )
