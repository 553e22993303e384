"""Stored layers: round trips, replacement, partition layouts and pruning, the serving table."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from refinery.jobs import publishing
from refinery.plans import layers
from refinery.plans import property_sales as P
from refinery.sources import files, object_store, serving
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def snapshot(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/sales_silver_snapshot.parquet")


def test_csv_round_trip_keeps_values(spark, scratch):
    ts = datetime.datetime(2024, 1, 2, 3, 4, 5, 123456)
    df = spark.createDataFrame([(1, float("nan"), float("inf"), True, ts, "a,b", ""),
                                (2, 0.1, -1e300, False, None, None, " x ")],
                               "a int, p double, q double, b boolean, t timestamp, s string, e string")
    path = os.path.join(scratch, "csv")
    files.write_csv(df, path, header=False)
    files.write_csv(df, path, header=False)
    back = files.read_csv(spark, path, schema=df.schema, header=False)
    assert as_bag(back.collect()) == as_bag(df.collect())
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert not text.startswith("a,")


def test_partitioned_rewrite_leaves_no_stale_directory(spark, snapshot, scratch):
    path = os.path.join(scratch, "by_band")
    files.write_parquet(snapshot, path, ["classificacao_tamanho_imovel"])
    files.write_parquet(snapshot.where("classificacao_tamanho_imovel <> 'grande'"), path,
                        ["classificacao_tamanho_imovel"])
    dirs = sorted(d for d in os.listdir(path) if "=" in d)
    assert dirs == ["classificacao_tamanho_imovel=medio", "classificacao_tamanho_imovel=pequeno"]


def test_layouts_hold_the_same_rows(spark, snapshot, scratch):
    storage = layers.Storage(scratch)
    layers.write_silver(snapshot, storage)
    result = {r["layout"]: (r["n"], r["same_rows"]) for r in layers.layout_consistency(spark, storage, snapshot).collect()}
    n = snapshot.count()
    assert result == {k: (n, True) for k in layers.SILVER_LAYOUTS}
    renovation = layers.read_silver(spark, storage, snapshot.schema, "foi_renovado_yr_renovated")
    assert renovation.schema == snapshot.schema
    assert renovation.where("NOT foi_renovado AND yr_renovated <> 0").count() == 0


def test_a_layout_that_lost_rows_is_reported(spark, snapshot, scratch):
    storage = layers.Storage(scratch)
    layers.write_silver(snapshot.limit(snapshot.count() // 2), storage)
    assert not any(r["same_rows"] for r in layers.layout_consistency(spark, storage, snapshot).collect())


def test_each_layer_runs_alone(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/property_sales_csv_lines.parquet")
    storage = layers.Storage(scratch)
    table = serving.CatalogServingTable("gold", "alone_test", location=f"{scratch}/serving", schema_location=f"{scratch}/gold.db")

    def run(layer):
        return layers.run_medallion(lines, storage, table, "2026-06-24", layers=(layer,))

    bronze = layers.parse_landed(lines).count()
    assert run("bronze").count() == bronze
    silver = run("silver").count()
    assert 0 < silver < bronze
    assert run("ddl").count() == 0
    assert run("gold").count() == silver


def test_a_returned_serving_table_outlives_other_jobs(spark, sf_small):
    first = publishing.gold_publish(spark, sf_small)
    before = first.count()
    publishing.medallion_run(spark, sf_small)
    assert first.count() == before


def test_band_read_prunes_partitions(spark, snapshot, scratch):
    storage = layers.Storage(scratch)
    files.write_parquet(snapshot, storage.silver("classificacao_tamanho_imovel"), ["classificacao_tamanho_imovel"])
    band = layers.read_band(spark, storage, snapshot.schema, "medio")
    plan = band._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(classificacao_tamanho_imovel" in plan
    assert "(classificacao_tamanho_imovel#" in plan and "= medio)]" in plan
    assert band.count() == snapshot.where("classificacao_tamanho_imovel = 'medio'").count()
    assert layers.read_band(spark, storage, snapshot.schema, "MEDIO").count() == 0


def test_catalog_serving_table(spark, snapshot, scratch):
    table = serving.CatalogServingTable("gold", "serving_test", location=os.path.join(scratch, "t"),
                                        schema_location=os.path.join(scratch, "gold.db"))
    layers.declare_gold(spark, table)
    layers.declare_gold(spark, table)
    first = layers.load_gold(snapshot, table)
    assert first.schema["floors"].dataType.simpleString() == "double"
    second = layers.load_gold(snapshot, table)
    assert second.count() == snapshot.count()
    with pytest.raises(serving.SchemaMismatch):
        layers.load_gold(snapshot.drop("zipcode"), table)
    with pytest.raises(serving.SchemaMismatch):
        layers.load_gold(snapshot.withColumn("zipcode", F.lit("1" * 21)), table)
    assert table.read(spark).count() == snapshot.count()


def test_jdbc_serving_table_on_embedded_database(spark, snapshot):
    # Derby cannot store NaN or infinities, so this load uses finite prices only.
    finite = snapshot.where("NOT isnan(price) AND abs(price) < double('inf')")
    target = serving.JdbcTarget("jdbc:derby:memory:refinery_test;create=true",
                                "org.apache.derby.jdbc.EmbeddedDriver", "gold", "house_sales_gold")
    table = serving.JdbcServingTable(target)
    layers.declare_gold(spark, table)
    layers.load_gold(finite.limit(5), table)
    back = layers.load_gold(finite, table)
    assert back.count() == finite.count()
    assert back.schema["floors"].dataType.simpleString() == "double"
    expected = finite.withColumn("floors", F.col("floors").cast("double")).select(back.columns)
    assert as_bag(back.collect()) == as_bag(expected.collect())
    with pytest.raises(serving.SchemaMismatch):
        layers.load_gold(finite.withColumn("zipcode", F.lit("1" * 21)), table)
    assert back.count() == finite.count()


def test_object_store_settings_travel_with_the_write(spark, snapshot, scratch):
    store = object_store.ObjectStore(endpoint="http://store:9000", access_key="made-up-key",
                                     secret_key="made-up-secret", path_style_access=True, ssl_enabled=False)
    opts = store.options()
    assert opts["fs.s3a.endpoint"] == "http://store:9000" and opts["fs.s3a.connection.ssl.enabled"] == "false"
    uri = "file://" + os.path.join(scratch, "silver")
    object_store.write_parquet(snapshot, uri, store)
    back = object_store.read_parquet(spark, uri, store, snapshot.schema)
    assert as_bag(back.collect()) == as_bag(snapshot.collect())


def test_publish_and_rerun_replace_silver(spark, sf_small, snapshot, scratch):
    raw = spark.read.parquet(f"{sf_small}/property_sales_raw.parquet")
    storage = layers.Storage(scratch)
    layers.write_silver(snapshot, storage)
    stored = layers.publish_silver(raw, storage, "2026-06-24", quarantine=True).collect()
    again = layers.publish_silver(raw, storage, "2026-06-24").collect()
    expected = P.silver_clean(raw, "2026-06-24")
    assert as_bag(stored) == as_bag(expected.collect()) == as_bag(again)
    ages = {d for d in os.listdir(storage.silver("idade_imovel")) if "=" in d}
    assert ages == {f"idade_imovel={r[0]}" for r in expected.select("idade_imovel").distinct().collect()}
    quarantined = spark.read.parquet(storage.quarantine)
    assert quarantined.count() == raw.count() - expected.count()
    assert as_bag(quarantined.collect()) == as_bag(P.silver_rejects(raw).collect())
    assert layers.read_silver(spark, storage, P.SILVER_SCHEMA).schema.simpleString() == P.SILVER_SCHEMA.simpleString()


def test_medallion_full_run_and_single_layer_reruns(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/property_sales_csv_lines.parquet")
    storage = layers.Storage(scratch)
    table = serving.CatalogServingTable("gold", "medallion_test", location=os.path.join(scratch, "serving"),
                                        schema_location=os.path.join(scratch, "gold.db"))
    full = layers.run_medallion(lines, storage, table, "2026-06-24").collect()
    silver_only = layers.run_medallion(lines, storage, table, "2026-06-24", layers=("silver", "gold")).collect()
    gold_only = layers.run_medallion(lines, storage, table, "2026-06-24", layers=("gold",)).collect()
    expected = P.silver_clean(layers.parse_landed(lines), "2026-06-24")
    expected = expected.withColumn("floors", F.col("floors").cast("double")).select(
        [c.name for c in layers.GOLD_COLUMNS])
    assert as_bag(full) == as_bag(expected.collect()) == as_bag(silver_only) == as_bag(gold_only)
    assert os.path.isdir(storage.gold_csv) and os.path.isdir(storage.gold_parquet)


def test_bags_match_sees_missing_and_extra_copies(spark):
    base = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, None)], "a int, b double")
    same = spark.createDataFrame([(2, None), (1, float("nan")), (1, float("nan"))], "a int, b double")
    fewer = spark.createDataFrame([(1, float("nan")), (2, None)], "a int, b double")
    more = spark.createDataFrame([(1, float("nan"))] * 2 + [(2, None)] * 2, "a int, b double")
    out = {r["name"]: (r["n"], r["same"]) for r in
           files.bags_match(base, {"same": same, "fewer": fewer, "more": more}).collect()}
    assert out == {"same": (3, True), "fewer": (2, False), "more": (4, False)}
