from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cardmill import scratch
from cardmill.errors import MissingDatasetError
from cardmill.sources.warehouse import Warehouse
from cardmill.specs import read_spec
from cardmill.streaming.activation import CardActivations, stream_card_activation
from cardmill.streaming.bursts import PurchaseBursts, stream_purchase_bursts
from cardmill.streaming.registrations import NewRegistrations, stream_new_registrations
from cardmill.streaming.settlement import InvoicePayments, stream_invoice_payments
from cardmill.streaming.takings import StoreDailyTotals, stream_store_daily
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    append_source_file,
    fail_before_commit,
    write_sources,
)

NOON = datetime(2023, 6, 14, 12)


@pytest.mark.parametrize(
    ("job", "query", "streamed", "output"),
    [
        (NewRegistrations, stream_new_registrations, ["registrations"], "delivered"),
        (InvoicePayments, stream_invoice_payments, ["payments"], "paid"),
        (StoreDailyTotals, stream_store_daily, ["purchases"], "totals"),
        (
            CardActivations,
            stream_card_activation,
            ["registrations", "purchases"],
            "activations",
        ),
        (PurchaseBursts, stream_purchase_bursts, ["purchases"], "bursts"),
    ],
    ids=["registrations", "payments", "stores", "activation", "bursts"],
)
def test_output_matches_sql_after_out_of_order_batches_and_restart(
    spark, tmp_path, monkeypatch, job, query, streamed, output
):
    tables = generate_edge_case_tables(seed=2)
    source = write_sources(
        tmp_path / "source",
        **{name: tables[name] for name in tables.keys() - set(streamed)},
    )

    def append_and_drain(batch_index):
        for name in streamed:
            append_source_file(tmp_path / "source", name, tables[name][batch_index::3])
        return job(spark, source, f"{tmp_path}/job").drain()

    append_and_drain(0)
    fail_before_commit(monkeypatch, output)
    with pytest.raises(StreamingQueryException):
        append_and_drain(1)
    assert assert_matches_sql(append_and_drain(2), read_spec(query), source) > 0


@pytest.fixture
def bursts_after(spark, tmp_path):
    """Return a function that appends purchases at the given minute offsets from noon and drains the stream.

    The function returns a sorted list of (start minute, purchase count) tuples, one per burst.
    """
    job = PurchaseBursts(spark, write_sources(tmp_path), f"{tmp_path}/job")

    def append_and_drain(*minutes):
        rows = [
            {"id_venda": m, "id_conta": 1, "dt_venda": NOON + timedelta(minutes=m)}
            for m in minutes
        ]
        append_source_file(tmp_path, "purchases", rows)
        return sorted(
            ((row.burst_start - NOON) // timedelta(minutes=1), row.attempts)
            for row in job.drain().collect()
        )

    return append_and_drain


def test_late_purchases_create_extend_and_merge_bursts(bursts_after):
    assert bursts_after(0, 10, 40, 50, 60, 70, 80, 90, 101) == [(40, 6)]
    assert bursts_after(20) == [(0, 3), (40, 6)]
    assert bursts_after(30, 20) == [(0, 10)]
    assert bursts_after(-10) == [(-10, 11)]


def test_multi_day_bursts_extend_at_either_end(bursts_after):
    # The short burst spans one midnight. The long burst starts on the day the short one ends and spans the next two.
    assert bursts_after(*range(-730, -699, 5), *range(0, 3_000, 10)) == [
        (-730, 7),
        (0, 300),
    ]
    assert bursts_after(3_000) == [(-730, 7), (0, 301)]
    assert bursts_after(-740, -10) == [(-740, 8), (-10, 302)]


def test_late_registration_matches_previously_ingested_purchases(spark, tmp_path):
    purchases = [
        {
            "id_venda": days,
            "id_conta": 1,
            "fl_status": "A",
            "dt_venda": NOON + timedelta(days),
        }
        for days in (-1, 6, 7)
    ]
    job = CardActivations(
        spark, write_sources(tmp_path, purchases=purchases), f"{tmp_path}/job"
    )
    assert job.drain().isEmpty()
    append_source_file(
        tmp_path,
        "registrations",
        [{"id_conta": 1, "dt_cadastro": "2023-06-14 23:00:00"}],
    )
    assert_same_rows(job.drain(), [(1, date(2023, 6, 14), NOON + timedelta(6), 1)])


def test_late_purchase_dated_before_registration_does_not_change_activation(
    spark, tmp_path
):
    def make_purchase(days):
        return {
            "id_venda": days,
            "id_conta": 1,
            "fl_status": "A",
            "dt_venda": NOON + timedelta(days),
        }

    registrations = [{"id_conta": 1, "dt_cadastro": "2023-06-14"}]
    job = CardActivations(
        spark,
        write_sources(
            tmp_path,
            registrations=registrations,
            purchases=[make_purchase(0), make_purchase(6)],
        ),
    )
    job.drain()
    append_source_file(tmp_path, "purchases", [make_purchase(-1)])
    assert_same_rows(job.drain(), [(1, date(2023, 6, 14), NOON, 2)])


def test_rejected_registrations_are_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    cases = [
        (1, "2023-06-12", None),
        (1, "2023-06-11", "late"),
        (None, "2023-06-14", "no account"),
    ]
    cases += [
        (1, "pendente", "no registration date"),
        (1, None, "no registration date"),
    ]
    registrations = [
        {"id_conta": account_id, "dt_cadastro": raw_date, "dt_carga": NOON}
        for account_id, raw_date, _ in cases
    ]
    job = NewRegistrations(
        spark, write_sources(tmp_path, registrations=registrations), f"{tmp_path}/job"
    )
    fail_before_commit(monkeypatch, "delivered")
    with pytest.raises(StreamingQueryException):
        job.drain()
    job.drain()
    assert_same_rows(
        job.quarantine.read().select("id_conta", "dt_cadastro", "reason"), cases[1:]
    )


def test_backlog_is_split_into_micro_batches_and_spark_conf_is_restored(
    spark, tmp_path
):
    source = write_sources(tmp_path, payments=[{"id_fatura": 1, "vl_pagamento": 5}])
    append_source_file(tmp_path, "payments", [{"id_fatura": 1, "vl_pagamento": 7}])
    original_conf = {key: spark.conf.get(key, None) for key in InvoicePayments.settings}
    job = InvoicePayments(spark, source, f"{tmp_path}/job", max_bytes_per_batch=1)
    stream = job.start()
    stream.awaitTermination()
    assert [progress.numInputRows for progress in stream.recentProgress] == [1, 1]
    assert_same_rows(job.read().select("payments", "vlr_pago"), [(2, 12)])
    assert {key: spark.conf.get(key, None) for key in original_conf} == original_conf


def test_stream_discovers_partition_column_from_directory_names(
    spark, odd_source, tmp_path
):
    purchases_df = Warehouse(spark, odd_source).read("purchases")
    purchases_df.write.parquet(f"{tmp_path}/purchases.parquet", partitionBy="cod_loja")
    assert_matches_sql(
        stream_store_daily(spark, str(tmp_path)),
        read_spec(stream_store_daily),
        odd_source,
    )


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingDatasetError):
        stream_store_daily(spark, str(tmp_path))


def test_micro_batch_cleans_up_intermediate_data(
    spark, odd_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    assert not PurchaseBursts(spark, odd_source, f"{tmp_path}/job").drain().isEmpty()
    assert not list((tmp_path / "shared").iterdir())


def test_running_stream_ingests_new_files(spark, tmp_path):
    job = StoreDailyTotals(spark, write_sources(tmp_path), f"{tmp_path}/job")
    stream = job.start(every="1 second")
    try:
        for num_rows in (1, 2):
            # Write to a staging directory first so the stream never reads a partially written file.
            append_source_file(
                tmp_path / "incoming",
                "purchases",
                [{"id_venda": n, "dt_venda": NOON} for n in range(num_rows)],
            )
            [staged_file] = list_data_files(tmp_path / "incoming" / "purchases.parquet")
            staged_file.rename(
                tmp_path / "purchases.parquet" / f"landed-{num_rows}.parquet"
            )
            stream.processAllAvailable()
            assert_same_rows(job.read().select("attempts"), [(num_rows,)])
    finally:
        stream.stop()
