"""Type-2 store history.

A snapshot run compares each store's open version with its current attributes
(name, city, county; NULL equals NULL).  A change closes the open version at the
run time and opens a new one; a new store opens its first version; everything
else stays.  The run time is always a parameter, never the clock, so a rerun
with the same input adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.operators.materialize import materialize
from caskline.operators.staging import UNASSIGNED

HISTORY_COLUMNS = ["store_id", "store_name", "city", "county", "scd_id", "updated_at",
                   "valid_from", "valid_to"]
CHECK_COLUMNS = ("store_name", "city", "county")


def version_id(key: str, valid_from: str):
    """Stable 32-character hex id of a version: digest of key and start instant."""
    return F.md5(F.concat_ws("-", F.col(key), F.unix_micros(F.col(valid_from)).cast("string")))


def snapshot_history(history: DataFrame, current: DataFrame, as_of: dt.datetime | str,
                     key: str = "store_id",
                     check_cols: Sequence[str] = CHECK_COLUMNS) -> DataFrame:
    """Apply current attributes to a type-2 history at run time ``as_of``."""
    run_at = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    history = history.select(*HISTORY_COLUMNS).distinct()
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).withColumn("_open", F.lit(True))
    # Explicit markers tell a matched side with NULL attributes from an absent side.
    cur = current.select(key, *[F.col(c).alias(f"cur_{c}") for c in check_cols],
                         F.lit(True).alias("_cur"))
    # One row per store; checkpointed because three branches read it.
    j = materialize(open_.join(cur, key, "full_outer"))

    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"cur_{c}"))
    in_open = F.coalesce(F.col("_open"), F.lit(False))
    in_cur = F.coalesce(F.col("_cur"), F.lit(False))
    changed = in_open & in_cur & ~same
    new_store = ~in_open & in_cur

    kept_open = j.where(in_open & ~changed).select(*HISTORY_COLUMNS)
    closed_now = j.where(changed).withColumn("valid_to", run_at).select(*HISTORY_COLUMNS)
    opened = (j.where(changed | new_store)
               .select(key, *[F.col(f"cur_{c}").alias(c) for c in check_cols])
               .withColumn("updated_at", run_at)
               .withColumn("valid_from", run_at)
               .withColumn("valid_to", F.lit(None).cast("timestamp"))
               .withColumn("scd_id", version_id(key, "valid_from"))
               .select(*HISTORY_COLUMNS))
    return closed.unionByName(kept_open).unionByName(closed_now).unionByName(opened)


def dim_store(history: DataFrame) -> DataFrame:
    """Store dimension: surrogate key per version and a current-version flag."""
    return history.select(
        version_id("store_id", "valid_from").alias("store_sk"),
        "store_id", "store_name", "city", "county", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def rebuild_history(staged: DataFrame) -> DataFrame:
    """Each store's names and places over time, dated by the days of its sales lines.

    A day shows the attributes of its last line by ``invoice_id``.  Lines without a date or store name
    don't count, nor do lines without a city or county where the store has complete ones.  Lines are
    reduced to one row per store and day before any window, so a busy store fills no task.
    """
    filled = lambda c: F.coalesce(F.col(c) != "", F.lit(False))
    place = lambda c: F.when(filled(c), F.col(c)).otherwise(F.lit(UNASSIGNED)).alias(c)
    shown = F.struct("store_name", place("city"), place("county"))
    complete = filled("city") & filled("county")
    days = (staged.where(F.col("transaction_date").isNotNull() & filled("store_name"))
            .groupBy("store_id", F.col("transaction_date").alias("valid_from"))
            .agg(F.max_by(F.when(complete, shown), F.when(complete, F.col("invoice_id"))).alias("complete"),
                 F.max_by(shown, "invoice_id").alias("any")))
    has_complete = F.max(F.col("complete").isNotNull()).over(Window.partitionBy("store_id"))
    in_order = Window.partitionBy("store_id").orderBy("valid_from")
    return (days.withColumn("now", F.when(has_complete, F.col("complete")).otherwise(F.col("any")))
            .where(F.col("now").isNotNull())
            .withColumn("before", F.lag("now").over(in_order))
            .where(~F.col("now").eqNullSafe(F.col("before")))
            .select("store_id", "now.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")))
