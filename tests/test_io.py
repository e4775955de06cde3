"""Sources and sinks: workbooks, versioned tables, CSV export, streams and
extracts."""

from __future__ import annotations

import glob
import os

import duckdb
from adoptlens.operators import model
from adoptlens.plans import adoption, loading, prep, revenue, streams
from adoptlens.sources import store
from adoptlens.sources.csv_files import load_csv
from adoptlens.sources.schemas import MOVEMENTS
from adoptlens.sources.workbooks import read_workbook_folder
from adoptlens.streaming import last_purchase as stream_lp
from adoptlens.streaming import monthly_trend
from tests import tables as tb
from tests.compare import diff, duck
from tests.xlsx import write_xlsx

HEADER = ["CNPJ", "Nome", "Município", "UF", "Portal B2B", "Integração"]


def test_workbook_folder_reads_all_workbooks_and_skips_other_files(spark, scratch):
    # Made-up platform users in two exports, plus a stray CSV that must be skipped.
    write_xlsx(f"{scratch}/export_mg.xlsx", [
        HEADER,
        ["11.222.333/0001-81", "FARMÁCIA UM", "Belo Horizonte", "MG", "Sim", "Sim"],
        ["n/a", "DROGARIA DOIS", None, "mg ", "Sim", "Não"],
    ])
    write_xlsx(f"{scratch}/export_go.xlsx", [
        HEADER,
        [11222333000181, "CLÍNICA TRÊS", "Goiânia", "GO", "Sim", "SIM"],
        [1.1222333000181e13, "CLÍNICA QUATRO", "Anápolis", "GO", "Sim", "Não"],
    ])
    with open(f"{scratch}/notes.csv", "w") as fh:
        fh.write("CNPJ,Nome\n1,x\n")
    raw = read_workbook_folder(spark, scratch)
    rows = sorted(raw.collect(), key=lambda r: r.platform_name)
    assert [r.platform_name for r in rows] == ["CLÍNICA QUATRO", "CLÍNICA TRÊS", "DROGARIA DOIS",
                                               "FARMÁCIA UM"]
    assert rows[2].platform_city is None
    assert rows[0].raw_tax_id == rows[1].raw_tax_id == "11222333000181"
    assert {r.source_file for r in rows} == {"export_mg.xlsx", "export_go.xlsx"}
    staged = loading.load_platform_workbooks(spark, scratch, f"{scratch}/staged")
    got = {r.platform_name: (r.tax_id, r.platform_state, r.integrated) for r in staged.collect()}
    assert got["DROGARIA DOIS"] == (None, "MG", 0)
    assert got["CLÍNICA TRÊS"] == ("11222333000181", "GO", 1)


def test_versions_publish_only_complete_writes(spark, scratch):
    target = f"{scratch}/t"
    assert store.current_version(spark, target) is None
    first = store.write_version(spark.range(3), target)
    os.makedirs(f"{target}/v=99999999999999999999-partial")  # an interrupted write: no _SUCCESS
    assert store.current_version(spark, target) == first
    second = store.write_version(spark.range(5), target)
    assert store.read_current(spark, target).count() == 5
    assert os.path.isdir(first.replace("file:", "")) and second > first


def test_export_round_trip_keeps_quotes_accents_and_nulls(spark, scratch):
    # Made-up layouts with a comma, a quote and a line break.
    m = tb.movements(spark, [dict(invoice_no=1, layout='A, "B"', amount=1234.5),
                             dict(invoice_no=2, layout="ÇÃO\nX", amount=0.0, issued_at=None),
                             dict(invoice_no=3, layout="PEDIDOWEB ", amount=0.00005)])
    src = f"{scratch}/src"
    os.makedirs(src)
    m.write.parquet(f"{src}/movements.parquet")
    back = {r.invoice_no: r for r in prep.export_movements_csv(spark, src, f"{scratch}/out").collect()}
    assert back["1"].layout == 'A, "B"' and back["1"].amount == "1234.5"
    assert back["2"].layout == "ÇÃO\nX" and back["2"].issued_at is None and back["2"].amount == "0.0"
    assert back["3"].layout == "PEDIDOWEB " and back["3"].amount == "0.0001"
    files = glob.glob(f"{scratch}/out/v=*/*.csv")
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert text.startswith("invoice_no,issued_at,") and "\r" not in text
    assert '"A, ""B"""' in text
    typed = load_csv(spark, os.path.dirname(files[0]), MOVEMENTS.schema, multiLine="true")
    assert sorted(r.invoice_no for r in typed.collect()) == [1, 2, 3]


def _split_movements(spark, folder, out, parts=5):
    """The movements table as `parts` files, in an order unrelated to time."""
    m = spark.read.parquet(f"{folder}/movements.parquet")
    pdf = m.toPandas()
    os.makedirs(out)
    for i in range(parts):
        piece = pdf[(pdf.invoice_no * 7919) % parts == (i * 3) % parts]
        spark.createDataFrame(piece, MOVEMENTS.schema).coalesce(1) \
            .write.parquet(f"{out}/part{i}")
    return [f"{out}/part{i}" for i in range(parts)]


def test_streams_resume_without_loss_or_double_count(spark, scratch, odd_folder):
    parts = _split_movements(spark, odd_folder, f"{scratch}/parts")
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    customers = spark.read.parquet(f"{odd_folder}/customers.parquet")

    def deliver(i):
        for f in glob.glob(f"{parts[i]}/*.parquet"):
            os.link(f, f"{incoming}/part{i}-{os.path.basename(f)}")

    deliver(0)
    deliver(1)
    stream_lp.start(spark, incoming, f"{scratch}/lp", files_per_batch=1).awaitTermination()
    monthly_trend.start(spark, incoming, customers, f"{scratch}/mt", files_per_batch=1).awaitTermination()
    deliver(2)
    # Restart: a new query over the same checkpoints picks up only new files.
    stream_lp.start(spark, incoming, f"{scratch}/lp", files_per_batch=1).awaitTermination()
    monthly_trend.start(spark, incoming, customers, f"{scratch}/mt", files_per_batch=1).awaitTermination()
    # Compaction folds the logs; later batches are read on top of the snapshot.
    assert stream_lp.compact(spark, f"{scratch}/lp") is not None
    monthly_trend.compact(spark, f"{scratch}/mt")
    for i in range(3, 5):
        deliver(i)
    # An export sent again under other names brings no new rows.
    for f in glob.glob(f"{parts[0]}/*.parquet"):
        os.link(f, f"{incoming}/again-{os.path.basename(f)}")
    stream_lp.start(spark, incoming, f"{scratch}/lp", files_per_batch=1).awaitTermination()
    monthly_trend.start(spark, incoming, customers, f"{scratch}/mt", files_per_batch=1).awaitTermination()
    # A third start with nothing new changes nothing.
    stream_lp.start(spark, incoming, f"{scratch}/lp", files_per_batch=1).awaitTermination()

    from adoptlens.plans.streams_sql import (STREAM_LAST_PURCHASE_SQL,
                                             STREAM_MONTHLY_CHANNEL_TREND_SQL)
    con = duck(odd_folder)
    lp = [tuple(r) for r in stream_lp.result(spark, f"{scratch}/lp").collect()]
    assert diff(lp, con.execute(STREAM_LAST_PURCHASE_SQL).fetchall()) is None
    mt = [tuple(r) for r in monthly_trend.result(spark, f"{scratch}/mt").collect()]
    assert diff(mt, con.execute(STREAM_MONTHLY_CHANNEL_TREND_SQL).fetchall()) is None


def test_approx_buyers_within_two_percent(spark, small_folder):
    approx = {r.month: r.approx_channel_buyers
              for r in revenue.approx_channel_buyers_by_month(spark, small_folder).collect()}
    exact = {r.month: r.channel_buyers
             for r in revenue.monthly_channel_trend(spark, small_folder).collect()
             if r.channel_buyers > 0}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n


def test_action_plan_order_and_extracts(spark, scratch, odd_folder):
    plan = adoption.action_plan(spark, odd_folder, target=f"{scratch}/plan")
    rows = plan.collect()
    keys = [(r.priority_rank, r.tax_id is None, r.tax_id or "") for r in rows]
    assert keys == sorted(keys)
    extracts = glob.glob(f"{scratch}/plan/v=*/supervisor_id=*")
    assert len(extracts) == len({r.supervisor_id for r in rows})
    con = duckdb.connect()
    for folder in extracts:
        sup = folder.rsplit("=", 1)[1]
        n = con.execute(f"SELECT count(*) FROM read_csv('{folder}/*.csv', header=true, "
                        f"all_varchar=true)").fetchone()[0]
        expected = sum(1 for r in rows if str(r.supervisor_id) == sup
                       or (r.supervisor_id is None and sup == "__HIVE_DEFAULT_PARTITION__"))
        assert n == expected


def test_star_schema_publishes_views_and_reruns_identically(spark, scratch, small_folder):
    from adoptlens.plans import star
    first = {r.table_name: r.rows for r in
             star.build_star_schema(spark, small_folder, target=f"{scratch}/m").collect()}
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == first["fact_sales"]
    second = {r.table_name: r.rows for r in
              star.build_star_schema(spark, small_folder, target=f"{scratch}/m").collect()}
    assert first == second and len(first) == 7
    assert spark.table("refresh_stamp").count() == 1


def test_stream_entry_points_share_state_per_source(spark, scratch, small_folder):
    a = streams.stream_last_purchase(spark, small_folder, target=f"{scratch}/s")
    b = streams.stream_last_purchase(spark, small_folder, target=f"{scratch}/s")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_fact_join_broadcasts_only_small_customer_tables(spark, small_folder):
    t = spark.read.parquet(f"{small_folder}/movements.parquet")
    c = spark.read.parquet(f"{small_folder}/customers.parquet")
    small = model.fact_sales(t, c)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        big = model.fact_sales(t, c)
        assert big.count() == model.fact_sales(t, c).count()
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "PythonUDF" not in small and "BatchEvalPython" not in small


def test_literal_anchor_reaches_the_scan_and_changes_nothing(spark, odd_folder):
    m = spark.read.parquet(f"{odd_folder}/movements.parquet")
    c = spark.read.parquet(f"{odd_folder}/customers.parquet")
    fixed = model.fact_sales(m, c, anchor=model.anchor_value(m))
    lazy = model.fact_sales(m, c)
    assert sorted(map(tuple, fixed.collect())) == sorted(map(tuple, lazy.collect()))
    plan = fixed._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(issued_at" in plan


def test_partitioned_export_writes_one_folder_per_value(spark, scratch):
    from adoptlens.sources.csv_files import export_partitioned
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "owner long, v string")
    export_partitioned(df, f"{scratch}/x", ["owner"])
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/x/owner=*"))
    assert folders == ["owner=1", "owner=__HIVE_DEFAULT_PARTITION__"]


def test_reports_run_on_the_stored_model(spark, scratch, small_folder):
    from adoptlens.operators import measures
    from adoptlens.plans import star
    star.build_star_schema(spark, small_folder, target=f"{scratch}/model")
    stored = star.load_star_schema(spark, f"{scratch}/model")
    from_store = measures.channel_by_period(stored.fact_sales, stored.anchor_day())
    from_raw = revenue.channel_by_period(spark, small_folder)
    assert sorted(map(tuple, from_store.collect())) == sorted(map(tuple, from_raw.collect()))


def test_refresh_all_matches_the_separate_jobs(spark, scratch, odd_folder):
    from adoptlens.plans import refresh, star
    out = {(r.stage, r.table_name): r.rows
           for r in refresh.refresh_all(spark, odd_folder, target=f"{scratch}/r").collect()}
    model_counts = {r.table_name: r.rows for r in
                    star.build_star_schema(spark, odd_folder, target=f"{scratch}/m").collect()}
    for name, rows in model_counts.items():
        assert out[("model", name)] == rows, name
    assert out[("adoption", "opportunities")] == adoption.opportunities(spark, odd_folder).count()
    assert out[("raw", "movements")] == spark.read.parquet(f"{odd_folder}/movements.parquet").count()
    stored_fact = star.load_star_schema(spark, f"{scratch}/r/model").fact_sales
    assert sorted(map(tuple, stored_fact.collect())) == \
        sorted(map(tuple, star.fact_sales(spark, odd_folder).collect()))
    assert glob.glob(f"{scratch}/r/action_plan/v=*/supervisor_id=*")


def test_command_line_runs_a_report(spark, scratch, small_folder, capsys):
    from adoptlens import cli
    assert "channel_by_period" in cli.reports() and "fact_sales" in cli.reports()
    assert cli.main(["report", "channel_by_period", "--data", small_folder,
                     "--out", f"{scratch}/cbp"]) == 0
    written = store.read_current(spark, f"{scratch}/cbp")
    assert sorted(map(tuple, written.collect())) == \
        sorted(map(tuple, revenue.channel_by_period(spark, small_folder).collect()))
    assert "wrote" in capsys.readouterr().out


def test_csv_extracts_load_like_the_parquet_tables(spark, scratch, odd_folder):
    from adoptlens.sources.csv_files import CSV_OPTIONS
    from adoptlens.sources.schemas import ERP_TABLES
    for spec in ERP_TABLES:
        df = spark.read.parquet(f"{odd_folder}/{spec.name}.parquet")
        df.write.options(**CSV_OPTIONS).csv(f"{scratch}/extracts/{spec.name}.csv")
    from_csv = {r.table_name: tuple(r) for r in
                loading.load_erp_csv(spark, f"{scratch}/extracts", f"{scratch}/raw_csv").collect()}
    from_parquet = {r.table_name: tuple(r) for r in
                    loading.load_erp_extracts(spark, odd_folder, f"{scratch}/raw_pq").collect()}
    assert from_csv == from_parquet
    loaded = store.read_current(spark, f"{scratch}/raw_csv/movements")
    original = spark.read.parquet(f"{odd_folder}/movements.parquet")
    assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0


def test_workbook_data_sheet_is_found_by_name(spark, scratch):
    # Made-up export whose first sheet is a cover page; the data sheet is second
    # and referenced by an absolute part path.
    write_xlsx(f"{scratch}/export.xlsx", [HEADER, ["11.222.333/0001-81", "UM", "X", "MG", "Sim", "Sim"]],
               cover=[["Relatório de usuários"], ["gerado em 2025-09-30"]])
    rows = read_workbook_folder(spark, scratch).collect()
    assert [(r.raw_tax_id, r.platform_name, r.integrated) for r in rows] == \
        [("11.222.333/0001-81", "UM", "Sim")]
