"""Parsing fetched feed pages into raw invoice-line rows.

Each page fetch attempt holds a JSON array of records.  Failed attempts
(non-200 status) and bodies cut off mid-transfer are ignored.  Per page
(month, page_number) the usable attempt fetched last wins; per invoice line
the record from the latest page (fetched_at, then page_id, then position in
the page) wins, since a line can be re-sent on several pages.

The record schema is declared: every field is read as text, JSON numbers
keep their literal text ('5', '2.5'), and unknown fields such as
``store_location`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.operators.dedup import keep_newest
from caskline.sources.tables import FEED_FIELDS

RECORD_SCHEMA = T.ArrayType(T.StructType([T.StructField(c, T.VariantType()) for c in FEED_FIELDS]))
PAGE_KEYS = ["month", "page_number"]


def latest_attempt_order():
    """Order of attempts of one page: latest fetch first, then highest page_id."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc()]


def is_complete_array(body: str) -> Column:
    """Whether a body parses completely as one JSON array."""
    # Inside an object, text after the array's end makes the whole object unreadable.
    alone = F.json_object_keys(F.concat(F.lit('{"p":'), F.col(body), F.lit("}"))) == F.array(F.lit("p"))
    return F.json_array_length(body).isNotNull() & alone


def _as_text(value: Column) -> Column:
    """A JSON value as text: strings as they are, numbers in their shortest decimal form (1e1 becomes 10)."""
    exact = value.try_cast("double").try_cast("decimal(38,18)")
    plain = F.regexp_replace(exact.cast("string"), r"\.?0+$", "")
    in_exponent_form = (F.schema_of_variant(value) == "DOUBLE") & (exact.cast("double") == value.try_cast("double"))
    return F.when(in_exponent_form, plain).otherwise(value.cast("string"))


def usable_attempts(pages: DataFrame) -> DataFrame:
    """Attempts with status 200 whose body parses completely as a JSON array of records."""
    texts = F.transform(F.from_json("body", RECORD_SCHEMA),
                        lambda r: F.struct(*[_as_text(r[c]).alias(c) for c in FEED_FIELDS]))
    parsed = pages.withColumn("records", texts)
    return parsed.where((F.col("http_status") == 200) & F.col("records").isNotNull() & is_complete_array("body"))


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The latest usable attempt of each page."""
    return keep_newest(usable_attempts(pages), PAGE_KEYS, latest_attempt_order())


def page_records(chosen: DataFrame) -> DataFrame:
    """One row per record of the chosen pages, with its page order columns."""
    return (chosen.select("month", "fetched_at", "page_id",
                          F.posexplode("records").alias("pos", "r"))
                  .select("month", "fetched_at", "page_id", "pos", "r.*"))


def latest_records(records: DataFrame) -> DataFrame:
    """One row per non-NULL invoice line: its record on the latest page, last position."""
    picked = keep_newest(records.where(F.col("invoice_line_no").isNotNull()), ["invoice_line_no"],
                         [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc()])
    return picked.select(*FEED_FIELDS, "month")


def ingest_feed_pages(pages: DataFrame) -> DataFrame:
    """Raw invoice-line rows (22 text fields and the page month) from fetched pages."""
    return latest_records(page_records(chosen_pages(pages)))


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages (month, page_number) fetched at least once but never usably."""
    seen = pages.select(*PAGE_KEYS).distinct()
    ok = usable_attempts(pages).select(*PAGE_KEYS).distinct()
    return seen.join(ok, PAGE_KEYS, "left_anti")
