"""Tests that streams match batch results for any file arrival order and that retries are idempotent."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward_shop import EXPORT_TIMES
from tests.support.costs import costs
from tests.support.plans import count_scanned_rows
from tests.support.tables import make_order_line, create_raw_df, values, write_source
from tests.support.twins import assert_same_rows, run_reference_query
from tillhouse.operators.skipping import rows_of_keys
from tillhouse.sources.tables import Table
from tillhouse.streaming import orders, products
from tillhouse.streaming.feeds import Feed

FIRST, SECOND, _ = EXPORT_TIMES
LATER = "2024-02-01 12:00:00 +0000"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file to the inbox, runs a job on all available input and returns its table."""
    source = write_source(
        tmp_path / "source",
        shopify_orders=[make_order_line("#0"), make_order_line("#0", "CAP")],
    )
    inbox = str(tmp_path / "inbox")
    target = str(tmp_path / "target")

    def run(job, *rows):
        if rows:
            table_name = (
                "order_reexports" if "exported_at" in rows[0] else "shopify_orders"
            )
            create_raw_df(spark, table_name, rows).coalesce(1).write.mode(
                "append"
            ).parquet(inbox)
        return job(spark, source, target, inbox)

    return run


@pytest.fixture
def fail_once_after(monkeypatch):
    """Return a helper that simulates node loss by failing the batch after a table's next successful upsert."""

    def inject_failure(table_name: str) -> None:
        original_upsert = Table.upsert

        def upsert_then_fail(table, *args, **kwargs):
            original_upsert(table, *args, **kwargs)
            if table.path.endswith(table_name):
                monkeypatch.undo()
                raise ConnectionError("stopped before the batch was committed")

        monkeypatch.setattr(Table, "upsert", upsert_then_fail)

    return inject_failure


def test_ingest_appends_each_file_exactly_once_on_batch_retry(deliver, tmp_path):
    job, row = orders.stream_order_items_ingest, make_order_line(
        "#1", lineitem_price="n/a", exported_at=SECOND
    )
    assert deliver(job, row, row).count() == 2
    for commit in (tmp_path / "target" / "checkpoint" / "commits").iterdir():
        commit.unlink()
    assert deliver(job).count() == 2
    ingested_df = deliver(job, make_order_line("#2", exported_at=FIRST))
    assert values(ingested_df, "order_number", "lineitem_price") == [
        ("#1", None),
        ("#1", None),
        ("#2", 10),
    ]


def test_rollup_aggregates_order_across_files_and_retries(deliver, fail_once_after):
    job = orders.stream_order_rollup
    deliver(
        job,
        make_order_line("#1", total="9"),
        make_order_line("#2", created_at=None, lineitem_quantity=None),
    )
    fail_once_after("orders")
    with pytest.raises(StreamingQueryException):
        deliver(
            job,
            make_order_line("#1", total="10", created_at="1999-01-01 00:00:00 +0000"),
        )
    rollup = values(
        deliver(job), "order_number", "order_total", "total_items", "line_item_count"
    )
    assert rollup == [("#1", 10, 2, 2), ("#2", None, None, 1)]


def test_older_version_does_not_overwrite_newer_version(deliver, fail_once_after):
    job = orders.stream_latest_order_state
    deliver(job, make_order_line("#1", financial_status="paid", exported_at=SECOND))
    fail_once_after("order_versions")
    with pytest.raises(StreamingQueryException):
        deliver(
            job,
            make_order_line(
                "#1", financial_status="pending", total="5", exported_at=FIRST
            ),
        )
    state_df = deliver(job, make_order_line("#1", exported_at=SECOND))
    assert values(
        state_df, "export_count", "financial_status", "order_total", "line_item_count"
    ) == [(2, "paid", None, 2)]


@pytest.mark.parametrize(
    "failing_table", ["order_family_ledger", "daily_family_revenue"]
)
def test_late_arriving_lines_redate_and_cancel_entire_orders(
    deliver, fail_once_after, failing_table
):
    job = products.stream_daily_family_revenue
    sub_cent_price = {"lineitem_price": "0.004"}

    def collect_daily_rows(df):
        return [(str(day), *rest) for day, *rest in values(df)]

    initial_df = deliver(
        job,
        make_order_line("#1", **sub_cent_price),
        make_order_line("#2", "CAP"),
        make_order_line("#3", None, None, created_at=None),
    )
    assert collect_daily_rows(initial_df) == [
        ("None", None, 1, 1, 10),
        ("2024-01-05", "cap", 1, 1, 10),
        ("2024-01-05", "tee", 1, 1, 0),
    ]
    fail_once_after(failing_table)
    with pytest.raises(StreamingQueryException):
        deliver(
            job,
            make_order_line("#1", created_at=LATER, **sub_cent_price),
            make_order_line("#2", cancelled_at=LATER),
        )
    final_df = deliver(job, make_order_line("#2", "CAP"))
    assert collect_daily_rows(final_df) == [
        ("None", None, 1, 1, 10),
        ("2024-02-01", "tee", 2, 2, Decimal("0.01")),
    ]


def test_uncatalogued_products_use_export_time_not_arrival_time(deliver):
    job = products.stream_uncatalogued_products
    deliver(
        job,
        make_order_line("#1", "NEW", "B", exported_at=SECOND),
        make_order_line("#1", exported_at=SECOND),
    )
    null_key_line = make_order_line("#2", None, None, exported_at=FIRST)
    uncatalogued_df = deliver(
        job, make_order_line("#2", " new", "A", exported_at=FIRST), null_key_line
    )
    (row,) = uncatalogued_df.toArrow().to_pylist()
    assert (row["product_key"], row["example_name"], row["line_count"]) == (
        "SKU|new",
        "A",
        2,
    )
    assert row["first_exported_at"] == FIRST


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, awkward_source, tmp_path
):
    original_conf = spark.conf.getAll
    orders.stream_order_rollup(spark, awkward_source, str(tmp_path))
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job",
    [
        orders.stream_order_items_ingest,
        orders.stream_order_rollup,
        orders.stream_latest_order_state,
        products.stream_daily_family_revenue,
        products.stream_uncatalogued_products,
    ],
)
def test_backfill_resumes_after_partial_failure(
    spark, awkward_source, tmp_path, monkeypatch, job
):
    original_catch_up = Feed.catch_up

    def catch_up_then_fail(*args):
        original_catch_up(*args)
        raise ConnectionError("stopped before the last delivery")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Feed, "catch_up", catch_up_then_fail)
        job(spark, awkward_source, str(tmp_path))

    assert_same_rows(
        job(spark, awkward_source, str(tmp_path)),
        run_reference_query(awkward_source, job.__name__),
    )


def test_single_order_batch_prunes_ledger_scan(deliver, monkeypatch):
    job = products.stream_daily_family_revenue
    scanned_row_counts = []
    deliver(job, *(make_order_line(f"#{number}") for number in range(1000, 2000)))
    deliver(job, *(make_order_line(f"#{number}") for number in range(2000, 2010)))

    def record_scanned_rows(*args):
        scanned_row_counts.append(count_scanned_rows(rows_of_keys(*args)))
        return rows_of_keys(*args)

    monkeypatch.setattr(products, "rows_of_keys", record_scanned_rows)
    daily_df = deliver(job, make_order_line("#2005", cancelled_at=LATER))

    assert values(daily_df, "line_count") == [(1009,)]
    assert 0 < max(scanned_row_counts) < 20


def test_orders_with_unchanged_date_are_not_reaggregated(spark, deliver):
    job = products.stream_daily_family_revenue
    order_numbers = range(1000, 1100)
    deliver(
        job,
        *(
            make_order_line(f"#{number}", f"K{number}X{item}")
            for number in order_numbers
            for item in range(30)
        ),
    )

    with costs(spark) as metrics:
        daily_df = deliver(
            job, *(make_order_line(f"#{number}") for number in order_numbers)
        )

    assert values(daily_df, "line_count") == [(1,)] * 3000 + [(100,)]
    assert 0 < metrics["shuffled_rows"] < 3800


def test_line_with_null_timestamp_inherits_order_date_in_any_arrival_order(deliver):
    job = products.stream_daily_family_revenue
    deliver(job, make_order_line("#1", created_at=None), make_order_line("#2"))
    daily_df = deliver(
        job, make_order_line("#1", "CAP"), make_order_line("#2", "CAP", created_at=None)
    )
    daily_rows = [(str(day), *rest) for day, *rest in values(daily_df)]
    assert daily_rows == [
        ("2024-01-05", "cap", 2, 2, 20),
        ("2024-01-05", "tee", 2, 2, 20),
    ]


def test_batch_shuffles_stored_totals_once_regardless_of_prior_batch_count(
    spark, deliver
):
    job = products.stream_daily_family_revenue
    deliver(job, *(make_order_line("#1", f"K{item}") for item in range(3000)))
    deliver(job, make_order_line("#2", "K0"))

    with costs(spark) as metrics:
        daily_df = deliver(job, make_order_line("#3", "K0"))

    assert values(daily_df, "line_count", "gross_revenue") == [(1, 10)] * 2999 + [
        (3, 30)
    ]
    assert 0 < metrics["shuffled_rows"] < 3500


def test_daily_totals_reset_after_all_lines_are_cancelled(deliver):
    job = products.stream_daily_family_revenue
    deliver(job, make_order_line("#1", lineitem_quantity="7"))
    assert deliver(job, make_order_line("#1", cancelled_at=LATER)).isEmpty()
    assert values(
        deliver(job, make_order_line("#2")), "line_count", "units_sold", "gross_revenue"
    ) == [(1, 1, 10)]
