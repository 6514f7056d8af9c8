"""Small hand-built inputs for the rules the reports must get right.

All rows below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from base58_encoding import encode_check
from table_access import data_dir

from ledgerflow import schemas
from ledgerflow.functions.base58check import is_valid_address
from ledgerflow.operators import cards, merchants, pages, spending

D = dt.datetime


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def cards_df(spark, rows):
    return frame(spark, schemas.CARD, rows)


def instances_df(spark, rows):
    return frame(spark, schemas.CARD_INSTANCE, rows)


def shipping_df(spark, rows):
    return frame(spark, schemas.CARD_INSTANCE_SHIPPING, rows)


def txs_df(spark, rows):
    return frame(spark, schemas.CARD_TRANSACTIONS, rows)


def rates_df(spark, rows):
    return spark.createDataFrame(rows, "symbol string, dollar double")


def by_key(df, key="card_id"):
    return {r[key]: r for r in df.collect()}


def test_milestones_issue_from_first_instance_activation_from_any(spark):
    c = cards_df(spark, [(1, D(2020, 1, 1), "ACTIVE"), (2, D(2020, 1, 1), "ACTIVE"), (3, D(2020, 1, 1), None)])
    i = instances_df(spark, [
        (10, 1, D(2020, 1, 1), None, None, "created", None),
        (11, 1, D(2020, 2, 1), D(2020, 2, 3), None, "activated", None),
        (20, 2, D(2020, 1, 1), None, None, "created", None),
        (21, 2, D(2020, 2, 1), None, None, "created", None),
    ])
    s = shipping_df(spark, [
        (10, "shipped", D(2020, 1, 2)), (10, "shipped", D(2020, 1, 2)),
        (21, "shipped", D(2020, 2, 2)), (20, "SHIPPED", D(2020, 1, 2)), (20, "shipped ", D(2020, 1, 3)),
    ])
    t = txs_df(spark, [
        (100, 1, D(2020, 1, 5), "m", "declined", 1.0, "USD"),
        (101, 1, D(2020, 1, 9), "m", "completed", 1.0, "USD"),
        (102, 99, D(2019, 1, 1), "m", "completed", 1.0, "USD"),
    ])
    ms = by_key(cards.card_milestones(c, i, s, t))
    assert set(ms) == {1, 2, 3}
    assert ms[1]["issued_date"] == D(2020, 1, 2)
    assert ms[1]["activation_date"] == D(2020, 2, 3)
    assert ms[1]["first_used_date"] == D(2020, 1, 5)
    # Only a replacement shipped; status spellings other than 'shipped' do not count.
    assert ms[2]["issued_date"] is None
    assert (ms[3]["issued_date"], ms[3]["activation_date"], ms[3]["first_used_date"]) == (None, None, None)


def test_first_and_latest_instance_ties_break_on_id(spark):
    i = instances_df(spark, [
        (8, 1, D(2020, 1, 1), None, None, None, None),
        (7, 1, D(2020, 1, 1), None, D(2020, 1, 3), None, None),
    ])
    rep = cards.card_replacements(i).first()
    assert (rep["first_instance_id"], rep["latest_instance_id"], rep["n_replacements"]) == (7, 8, 1)
    # Latest is 8, which is not deactivated: the card is not canceled.
    assert cards.canceled_cards(i).count() == 0


def test_slow_adoption_gaps_are_strict_calendar_days(spark):
    ms = spark.createDataFrame(
        [
            (1, D(2020, 1, 1), D(2020, 1, 1, 12), D(2020, 1, 4), D(2020, 1, 12)),
            (2, D(2020, 1, 1), D(2020, 1, 1, 12), D(2020, 1, 5), D(2020, 1, 11)),
            (3, D(2020, 1, 1), D(2020, 1, 1, 12), D(2020, 1, 5), D(2020, 1, 12)),
            (4, D(2020, 1, 1), D(2020, 1, 1, 23, 59), D(2020, 1, 5, 0, 1), D(2020, 1, 30)),
            (5, D(2020, 1, 1), None, D(2020, 1, 5), D(2020, 1, 30)),
        ],
        "card_id bigint, ordered_date timestamp_ntz, issued_date timestamp_ntz, "
        "activation_date timestamp_ntz, first_used_date timestamp_ntz",
    )
    assert sorted(r.card_id for r in cards.slow_adoption_cards(ms).collect()) == [3, 4]


def test_days_active_counts_from_creation(spark):
    i = instances_df(spark, [(1, 1, D(2020, 1, 1, 20), D(2020, 1, 6), D(2020, 1, 11, 1), None, "expired")])
    assert cards.canceled_cards(i).first()["n_days_active"] == 10


def test_merchant_counts_distinct_per_status(spark):
    t = txs_df(spark, [
        (1, 1, D(2020, 1, 1), "Acme", "pending", 5.0, "USD"),
        (1, 1, D(2020, 1, 1), "Acme", "completed", 5.0, "USD"),
        (1, 1, D(2020, 1, 1), "Acme", "completed", 5.0, "USD"),
        (2, 1, D(2020, 1, 1), None, "completed", 5.0, "USD"),
    ])
    counts = {(r.merchant_name, r.status): r.n for r in merchants.merchant_tx_counts(t).collect()}
    assert counts == {("Acme", "pending"): 1, ("Acme", "completed"): 1, (None, "completed"): 1}
    totals = {r.merchant_name: r.n for r in merchants.merchant_tx_totals(t).collect()}
    assert totals == {"Acme": 1, None: 1}


def test_spend_dedups_tuples_not_ids_and_skips_unrated(spark):
    rates = rates_df(spark, [("USD", 1.0), ("EUR", 0.8), ("GBP", 0.5), ("BRL", 5.0), ("ZZZ", 0.0)])
    t = txs_df(spark, [
        (1, 1, D(2020, 1, 1), "m", "completed", 10.0, "USD"),
        (1, 1, D(2020, 1, 1), "m", "completed", 12.0, "USD"),
        (1, 1, D(2020, 1, 1), "m", "completed", 12.0, "USD"),
        (2, 2, D(2020, 1, 1), "m", "completed", 80.0, "EUR"),
        (3, 2, D(2020, 1, 1), "m", "completed", 10.0, "USD"),
        (4, 2, D(2020, 1, 1), "m", "completed", 5.0, "COP"),
        (5, 3, D(2020, 1, 1), "m", "completed", 5.0, "ZZZ"),
        (6, 4, D(2020, 1, 1), "m", "Completed", 5.0, "USD"),
        (7, 5, D(2020, 1, 1), "m", "completed", -3.0, "USD"),
    ])
    totals = {r.card_id: r.total_spent for r in spending.card_spend_totals(t, rates).collect()}
    assert totals == {1: 22.0, 2: 110.0, 3: None, 5: -3.0}
    top = [r.card_id for r in spending.top_spending_cards(t, rates, k=10).collect()]
    assert top == [2, 1, 5, 3]


def test_dated_rates_use_the_reply_in_force(spark):
    snaps = spark.createDataFrame(
        [
            (1, D(2020, 1, 1, 12), "USD", '{"rates": {"EUR": 0.5, "USD": 1.0}, "base": "USD", "date": "2020-01-01"}'),
            (2, D(2020, 1, 3, 12), "USD", '{"rates": {"EUR": 0, "USD": 1.0}, "base": "USD", "date": "2020-01-03"}'),
            (3, D(2020, 1, 5, 12), "USD", '{"rates": {"EUR": 0.25, "USD": 1.0}, "base": "USD", "date": "2020-01-05"}'),
        ],
        schemas.RATE_SNAPSHOTS,
    )
    from ledgerflow.sources.rates import rate_intervals

    t = txs_df(spark, [
        (1, 1, D(2020, 1, 1, 11), "m", "completed", 1.0, "EUR"),   # before any reply: no rate
        (2, 2, D(2020, 1, 1, 13), "m", "completed", 1.0, "EUR"),   # reply 1: 2.0
        (3, 3, D(2020, 1, 4, 13), "m", "completed", 1.0, "EUR"),   # reply 2 is zero: reply 1
        (4, 4, D(2020, 1, 9, 0), "m", "completed", 1.0, "EUR"),    # after the last reply: 4.0
    ])
    got = {r.card_id: r.total_spent for r in spending.top_spending_cards_dated_rates(t, rate_intervals(snaps)).collect()}
    assert got == {1: None, 2: 2.0, 3: 2.0, 4: 4.0}


def test_rank_shares_ties_and_spreads_ranges(spark, monkeypatch):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 5, 3, 9, 1, 3, 3])], "k long, v double")
    dealt, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self: dealt.append(checkpoint(self)) or dealt[-1])
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        ranked = {r.k: r.rank for r in spending.descending_rank(df, "v").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert ranked == {3: 1, 0: 2, 1: 2, 2: 4, 5: 4, 6: 4, 4: 7}
    assert dealt[0].select("_rng").distinct().count() == 3


OWN = encode_check(b"\x00" + bytes(range(40, 60)))
ADDRESSES = [
    (OWN, True),
    (OWN[1:], False),
    ("no address at all", False),
    (encode_check(b"\x05" + bytes(range(20))), True),
    ("bc1" + OWN[3:].lower(), False),
    (encode_check(b"\x00" * 21), True),
    (OWN[:-1] + ("b" if OWN[-1] != "b" else "c"), False),
    (encode_check(b""), True),
    ("", False),
    (OWN + "\n", True),
    (" " + OWN, False),
    (OWN + "é", False),
]


@pytest.mark.parametrize("address,valid", ADDRESSES)
def test_base58check(address, valid):
    assert is_valid_address(address) is valid


def tx(height, fee, ins=(), outs=(), value=100):
    return {
        "hash": f"h{height}-{fee}", "block_height": height, "block_time": 1_600_000_000, "fee": fee,
        "outputs_value": value,
        "inputs": [{"prev_addresses": list(a) if a is not None else None} for a in ins],
        "outputs": [{"addresses": list(a) if a is not None else None} for a in outs],
    }


def page_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.BLOCK_PAGES)


def test_page_checks_reasons_and_first_arrival(spark):
    good = [tx(30, 2), tx(30, 3)]
    rows = [
        (1, D(2020, 1, 1), 1, {"page": "1", "page_total": "3", "list": good}),
        (2, D(2020, 1, 1), 1, {"page": "1", "page_total": "3", "list": [tx(30, 9)]}),   # repeat: dropped
        (3, D(2020, 1, 1), 2, None),
        (4, D(2020, 1, 1), 2, {"page": "x", "page_total": "3", "list": good}),
        (5, D(2020, 1, 1), 2, {"page": "1", "page_total": "3", "list": good}),
        (6, D(2020, 1, 1), 2, {"page": " 02", "page_total": "3", "list": []}),
        (7, D(2020, 1, 1), 2, {"page": "2", "page_total": "3", "list": [tx(30, 1), tx(35, 1), tx(30, 1)]}),
        (8, D(2020, 1, 1), 3, {"page": "03", "page_total": " 3", "list": [tx(30, 3), tx(30, 4)]}),
    ]
    p = page_rows(spark, rows)
    reasons = {r.fetch_id: r.reason for r in pages.page_rejects(p).collect()}
    assert reasons == {3: "null_body", 4: "bad_page_number", 5: "page_mismatch", 6: "empty_page", 7: "mixed_heights"}
    kept = {(r.block_height, r.page): r.fetch_id for r in pages.accepted_pages(p).collect()}
    assert kept == {(30, 1): 1, (30, 3): 8}
    stats = {r.page: (r.n, r.total_fees, r.avg_fee) for r in pages.page_fee_stats(pages.kept_pages(p)).collect()}
    # Means 2.5 and 3.5 round half to even.
    assert stats == {1: (2, 5, 2), 3: (2, 7, 4)}
    comp = pages.block_completeness(pages.kept_pages(p)).first()
    assert (comp.page_total, comp.pages_seen, comp.missing_pages, comp.is_complete) == (3, 2, 1, False)
    gaps = pages.block_page_gaps(pages.kept_pages(p)).first()
    assert list(gaps.missing) == [2]


def test_normalize_keeps_valid_addresses_in_order_and_identical_rows(spark):
    a0, a2 = ADDRESSES[0][0], ADDRESSES[2][0]
    same = tx(40, 1, ins=[[a0, a2, a0], None, [None]], outs=[[a0 + "\n"], [" " + a0]], value=None)
    p = page_rows(spark, [(1, D(2020, 1, 1), 1, {"page": "1", "page_total": "1", "list": [same, same]})])
    rows = pages.normalize_block_transactions(p).orderBy("tx_index").collect()
    assert [r.tx_index for r in rows] == [0, 1]
    assert list(rows[0].input_addresses) == [a0, a0]
    assert list(rows[0].output_addresses) == [a0 + "\n"]
    assert rows[0].transaction_value is None


def test_strict_csv_load_binds_by_header_and_fails_on_bad_rows(spark, tmp_path):
    from ledgerflow.sources.csv_tables import load_csv_folder

    good = tmp_path / "good"
    good.mkdir()
    (good / "card.csv").write_text(
        "status,creation_date,id\nACTIVE ,2020-01-01 10:00:00,1\n,2020-01-02 00:00:00,2\n"
    )
    (good / "notes.txt").write_text("ignored")
    counts = {r.table_name: r.n_rows for r in load_csv_folder(spark, str(good)).collect()}
    assert counts == {"card": 2}
    loaded = spark.table("card").orderBy("id").collect()
    assert loaded[0].asDict() == {"id": 1, "creation_date": D(2020, 1, 1, 10), "status": "ACTIVE "}
    assert loaded[1].status is None
    for name, text in {
        "extra": "id,creation_date,status\n1,2020-01-01 10:00:00,ACTIVE,EXTRA\n",
        "timestamp": "id,creation_date,status\n1,2020-13-45 10:00:00,ACTIVE\n",
        "number": "id,creation_date,status\nx1,2020-01-01 10:00:00,ACTIVE\n",
    }.items():
        bad = tmp_path / name
        bad.mkdir()
        (bad / "card.csv").write_text(text)
        with pytest.raises(Exception):
            load_csv_folder(spark, str(bad)).collect()


def test_csv_folder_of_part_files_is_one_table(spark, tmp_path):
    from ledgerflow.sources.csv_tables import load_csv_folder

    parts = tmp_path / "card.csv"
    parts.mkdir()
    for i in (1, 2):
        (parts / f"part-{i}.csv").write_text(f"status,creation_date,id\nACTIVE,2020-01-01 10:00:00,{i}\n")
    assert [tuple(r) for r in load_csv_folder(spark, str(tmp_path)).collect()] == [("card", 2)]
    assert sorted(r.id for r in spark.table("card").collect()) == [1, 2]
    (parts / "part-3.csv").write_text("status,creation_date,id\nACTIVE,2020-01-01 10:00:00,x\n")
    with pytest.raises(Exception):
        load_csv_folder(spark, str(tmp_path)).collect()


def test_json_pages_read_numbers_and_strings(spark, tmp_path):
    from ledgerflow.sources.pages_json import page_headers, read_block_pages_json

    lines = [
        '{"fetch_id": 1, "received_at": "2020-01-01 00:00:00", "requested_page": 3, "data": {"page": 3, "page_total": 25, "list": []}, "extra": 1}',
        '{"fetch_id": 2, "received_at": "2020-01-01 00:00:01", "requested_page": 3, "data": {"page": " 03", "page_total": "25", "list": null}}',
        '{"fetch_id": 3, "received_at": "2020-01-01 00:00:02", "requested_page": 3, "data": null}',
    ]
    (tmp_path / "pages.json").write_text("\n".join(lines) + "\n")
    got = {r.fetch_id: (r.page, r.page_total, r.n_txs) for r in page_headers(read_block_pages_json(spark, str(tmp_path))).collect()}
    assert got == {1: (3, 25, 0), 2: (3, 25, None), 3: (None, None, None)}


def test_merges_are_idempotent(spark, tmp_path):
    from ledgerflow.plans.incremental import merge_new_transactions, upsert_card_milestones

    table = str(tmp_path / "txs")
    b1 = txs_df(spark, [(1, 1, D(2020, 1, 1), None, "pending", 5.0, None), (1, 1, D(2020, 1, 1), None, "pending", 5.0, None)])
    b2 = txs_df(spark, [(1, 1, D(2020, 1, 1), None, "completed", 5.0, None), (1, 1, D(2020, 1, 1), None, "pending", 5.0, None)])
    for b in (b1, b2, b2):
        stored = merge_new_transactions(spark, table, b)
    assert sorted(r.status for r in stored.collect()) == ["completed", "pending"]

    store = str(tmp_path / "milestones")
    c = cards_df(spark, [(1, D(2020, 1, 1), "ACTIVE")])
    late_first = instances_df(spark, [(5, 1, D(2019, 12, 1), D(2019, 12, 3), None, None, None)])
    first_batch = instances_df(spark, [(9, 1, D(2020, 1, 2), D(2020, 1, 9), None, None, None)])
    ship = shipping_df(spark, [(5, "shipped", D(2019, 12, 2)), (9, "shipped", D(2020, 1, 3))])
    no_tx = txs_df(spark, [])
    upsert_card_milestones(spark, store, c, first_batch, ship.where("card_instance_id = 9"), no_tx)
    for _ in range(2):
        ms = upsert_card_milestones(spark, store, c.limit(0), late_first, ship.where("card_instance_id = 5"), no_tx)
    row = ms.first()
    assert (row.issued_date, row.activation_date) == (D(2019, 12, 2), D(2019, 12, 3))
    assert ms.count() == 1


def test_fee_anomaly_flags_a_page_far_from_recent_blocks(spark, tmp_path):
    from ledgerflow.plans.block_reports import fee_anomaly_pages

    rows = []
    fetch = 0
    for h in range(100, 900, 100):
        for p in range(1, 4):
            fetch += 1
            fee = 10 + (p % 2) if not (h == 800 and p == 2) else 500
            lst = [tx(h, fee), tx(h, fee)]
            rows.append((fetch, D(2020, 1, 1), p, {"page": str(p), "page_total": "3", "list": lst}))
    folder = str(tmp_path)
    page_rows(spark, rows).write.parquet(f"{folder}/block_pages.parquet")
    flagged = [(r.block_height, r.page) for r in fee_anomaly_pages(spark, folder).collect()]
    assert flagged == [(800, 2)]


def test_named_sql_reports_chain_by_view(spark):
    from ledgerflow.sources.views import preview, register_tables, run_named_query

    register_tables(spark, os.path.join(data_dir(), "odd"))
    run_named_query(spark, "per_card", "SELECT card_id, count(*) AS n FROM card_transactions GROUP BY card_id")
    busiest = run_named_query(spark, "busiest", "SELECT max(n) AS top FROM per_card").first().top
    direct = spark.table("card_transactions").groupBy("card_id").count().agg(F.max("count")).first()[0]
    assert busiest == direct
    assert preview(spark, "per_card", 3).count() == 3


def test_canonical_merchant_lowers_each_character_on_its_own(spark):
    # Made-up merchant spellings for the test.
    names = ["  ΟΔΟΣ  Cafe ", "οδοσ cafe", "Ωmega\tBar", "ωMEGA bar", "Solo"]
    df = spark.createDataFrame([(n,) for n in names], "merchant_name string")
    got = [r.c for r in df.select(merchants.canonical_merchant(F.col("merchant_name")).alias("c")).collect()]
    assert got == ["οδοσ cafe", "οδοσ cafe", "ωmega bar", "ωmega bar", "solo"]
