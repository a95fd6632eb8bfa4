"""Round trips of the small sources and sinks: alias CSV files and the count ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from caskline.sources import aliases, feed, fetching, ledger, tables
from compare import assert_same_rows, spark_rows


def test_alias_csv_keeps_quoted_commas(spark, scratch_dir):
    # Made-up alias rows, one with a comma and quotes inside a quoted value.
    path = f"{scratch_dir}/vendors.csv"
    with open(path, "w") as fh:
        fh.write("raw_vendor_name,canonical_vendor_name,notes\n")
        fh.write('"Oak ""Reserve"", Inc.",OAK RESERVE,Suffix Cleanup\n')
        fh.write("PINE  BARREL LLC, PINE BARREL,\n")
    rows = aliases.read_alias_csv(spark, path, tables.VENDOR_ALIAS_SCHEMA).collect()
    assert rows[0]["raw_vendor_name"] == 'Oak "Reserve", Inc.'
    assert rows[1]["canonical_vendor_name"] == " PINE BARREL" and rows[1]["notes"] is None


def test_ledger_update_and_round_trip(spark, scratch_dir):
    t = dt.datetime
    old = spark.createDataFrame([("2025-01-01", 10, t(2025, 2, 1)), ("2025-02-01", None, t(2025, 3, 1))],
                                tables.COUNT_CHECK_SCHEMA)
    new = spark.createDataFrame([("2025-02-01", 12, t(2025, 3, 5)), ("2025-01-01", 9, t(2025, 1, 15))],
                                tables.COUNT_CHECK_SCHEMA)
    updated = ledger.update_count_ledger(old, new)
    got = {r["partition"]: r["expected_rows"] for r in updated.collect()}
    assert got == {"2025-01-01": 10, "2025-02-01": 12}
    ledger.write_ledger(updated, f"{scratch_dir}/ledger")
    assert_same_rows(spark_rows(ledger.read_ledger(spark, f"{scratch_dir}/ledger")),
                     spark_rows(updated))


def test_alias_csv_round_trip_keeps_every_character(spark, scratch_dir):
    # Made-up names with characters that CSV files treat specially.
    rows = [('a "b", c', " d\\", "line\nbreak"), ("e\\\"", "\u00a0f ", None), (None, "g", "h\r\ni"), ("#j", "'k'", "\tl"),
            (None, None, None)]
    table = spark.createDataFrame(rows, tables.VENDOR_ALIAS_SCHEMA)
    aliases.write_alias_csv(table, f"{scratch_dir}/list")
    read = aliases.read_alias_csv(spark, f"{scratch_dir}/list", tables.VENDOR_ALIAS_SCHEMA)
    assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, rows))


def test_unusable_aliases_are_set_aside_and_conflicts_reported(spark):
    # Made-up entries; the first two share a key.
    table = spark.createDataFrame([("Oak  Inc", "OAK", None), ("OAK\u00a0INC ", " ASH", "x"), ("  ", "ELM", None), ("fir", None, None)],
                                  tables.VENDOR_ALIAS_SCHEMA)
    entries = aliases.alias_entries(table, "vendor", "raw_vendor_name", "canonical_vendor_name")
    assert entries.where("NOT is_usable").count() == 2
    assert [tuple(r) for r in aliases.alias_lookup(entries).collect()] == [("vendor", "OAK INC", "ASH", None, None, 2, True)]


def test_live_pages_are_retried_and_failures_stay_apart(spark):
    def answer(month, page):
        if page == 3:
            raise OSError("made up for the test: no connection")
        return (200, "[]") if page == 1 else (503, None)

    wanted = spark.createDataFrame([("2025-01", 1), ("2025-01", 2), ("2025-01", 3)], "month string, page_number int")
    got = fetching.fetch_pages(wanted, fetching.live_source(answer, connections=2, wait=(0.0, 0.01)))
    assert [tuple(r)[1:7] for r in got.orderBy("page_number").collect()] == [
        (1, 1, 200, True, 0, "[]"), (2, 3, 503, False, None, None), (3, 3, None, False, None, None)]


def test_a_stopped_fetch_goes_on_from_its_store(spark, scratch_dir):
    wanted = spark.range(1, 41).selectExpr("'2025-01' AS month", "CAST(id AS int) AS page_number")
    asked = []

    def source(pages, attempt):
        numbers = sorted(r["page_number"] for r in pages.collect())
        if len(asked) == 2:
            raise OSError("made up for the test: the fetch stops here")
        asked.append(numbers)
        # Page 7 never arrives.
        return pages.selectExpr("month", "page_number", "CAST(page_number AS bigint) AS page_id", "current_timestamp() AS fetched_at",
                                "IF(page_number = 7, 500, 200) AS http_status", "IF(page_number = 7, NULL, '[]') AS body")

    steps = {"store": f"{scratch_dir}/pages", "pages_per_step": 10}
    with pytest.raises(OSError):
        fetching.fetch_pages(wanted, source, **steps)
    before, asked[:] = sum(asked, []), [[], [], []]
    got = fetching.fetch_pages(wanted, source, **steps)
    assert sorted(set(before) | set(sum(asked, []))) == list(range(1, 41))
    assert not set(before) & set(sum(asked, [])) - {7}
    assert {(r["page_number"], r["attempts"]) for r in got.where("NOT fetched").collect()} == {(7, 3)}
    assert got.count() == 40 and feed.ingest_feed_pages(got).count() == 0


def test_numbers_in_pages_become_their_shortest_text(spark):
    # Made-up record: JSON numbers in several forms; text stays as it is.
    body = ('[{"invoice_line_no":"a","sale_bottles":1e1,"sale_dollars":1E-5,"sale_liters":2.50,"pack":5,'
            '"sale_gallons":-1.25e2,"itemno":"1e1","date":3e30,"county":null}]')
    pages = spark.createDataFrame([(1, "2025-07", 1, 200, None, 200, body)], tables.FEED_PAGE_SCHEMA)
    line = feed.ingest_feed_pages(pages).first()
    assert [line[c] for c in ("sale_bottles", "sale_dollars", "sale_liters", "pack", "sale_gallons", "itemno", "county")] == [
        "10", "0.00001", "2.5", "5", "-125", "1e1", None]
