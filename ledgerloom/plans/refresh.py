"""Whole-warehouse jobs: load, build, rebuild, publish, report and export.

A full refresh loads the raw extracts into ``raw``, builds every ``silver``
table from ``raw`` and the three ``gold`` tables from ``silver``. Each
table is replaced whole, so rerunning after a failure part way through
leaves every layer exactly as one clean run would: nothing from the
stopped run survives, because every table is rewritten.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.operators import devices, fulfillment, funnel, marts, reports, silver
from ledgerloom.plans.lineage import Lineage
from ledgerloom.sources.csvio import DEFAULT_NA_TOKENS, csv_ingest, export_csv
from ledgerloom.sources.extracts import MORE_TABLES, RAW_TABLES, Extracts, MissingExtractError
from ledgerloom.sources.warehouse import Warehouse

_REPORT = StructType(
    [StructField("table_name", StringType()), StructField("row_count", LongType())]
)
_LAYER_REPORT = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
    ]
)

# Gold tables in build order, with the tables that each is built from.
GOLD_INPUTS = {
    "order_fulfillment": ("fact_orders", "fact_shipments"),
    "funnel_daily": ("fact_web_events", "dim_product", "dim_sales_channel"),
    "device_health_daily": ("fact_device_telemetry", "dim_device", "dim_product"),
}

# Independent table writes of one layer are submitted from this many driver
# threads at once, so small tables do not leave the cluster idle while a
# large one finishes. Layers still run one after another.
PARALLEL_WRITES = 4


# Tables whose row order has a meaning: the last recorded carrier of an order.
ORDERED_TABLES = ("fact_shipments",)


def _write_all(wh: Warehouse, layer: str, tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Write every table of a layer, several at a time; report in input order."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        counts = {name: pool.submit(wh.write, df, layer, name) for name, df in tables.items()}
        return [(name, future.result()) for name, future in counts.items()]


def _by_place(rows: DataFrame) -> DataFrame:
    """Rows dealt to files in the order of their column ``_stored``, which is dropped."""
    return rows.repartitionByRange("_stored").sortWithinPartitions("_stored").drop("_stored")


def _in_stored_order(scan: DataFrame, build=lambda df: df) -> DataFrame:
    """``build(scan)`` dealt to files so that they keep the scan's stored row order."""
    return _by_place(build(scan.withColumn("_stored", fulfillment.stored_order())))


def _report(spark: SparkSession, rows: list[tuple], schema: StructType = _REPORT) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_raw(
    spark: SparkSession, extracts_dir: str, names: list[str] | None = None, wh: Warehouse | None = None
) -> list[tuple[str, int]]:
    """Copy each raw extract unchanged into ``raw.<name>``; return row counts.

    Every input is checked before anything is written, so a missing extract
    stops the job with its name and nothing is loaded.
    """
    names = list(names or RAW_TABLES)
    wh = wh or Warehouse(spark)
    src = Extracts(spark, extracts_dir)
    src.require(names)
    wh.ensure_layers()
    tables = {name: src.table(name) for name in names}
    return _write_all(wh, "raw", {n: _in_stored_order(t) if n in ORDERED_TABLES else t for n, t in tables.items()})


def raw_layer_load(
    spark: SparkSession, extracts_dir: str, names: list[str] | None = None
) -> DataFrame:
    """Load the raw layer and report ``(table_name, row_count)`` per table."""
    return _report(spark, load_raw(spark, extracts_dir, names))


def silver_of(name: str, raw: DataFrame) -> DataFrame:
    """The silver rows of a raw scan, in stored order where that has a meaning."""
    if name in ORDERED_TABLES:
        return _in_stored_order(raw, lambda df: silver.to_silver(name, df))
    return silver.to_silver(name, raw)


def stored(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write ``df`` as ``layer.name`` and return the stored table."""
    wh = Warehouse(df.sparkSession)
    wh.write(df, layer, name)
    return wh.table(layer, name)


def build_silver(
    spark: SparkSession, names: list[str] | None = None, wh: Warehouse | None = None
) -> list[tuple[str, int]]:
    """Build ``silver.<name>`` from ``raw.<name>`` for each raw table."""
    wh = wh or Warehouse(spark)
    names = list(names or RAW_TABLES)
    return _write_all(wh, "silver", {name: silver_of(name, wh.table("raw", name)) for name in names})


def silver_layer_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Load the raw layer from the extracts, then build and report every silver table."""
    load_raw(spark, extracts_dir)
    return _report(spark, build_silver(spark))


def silver_passthrough(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Copy the tables that need no cleaning into silver; report their rows."""
    names = [n for n in RAW_TABLES if n in silver.PASSTHROUGH_TABLES]
    load_raw(spark, extracts_dir, names)
    return _report(spark, build_silver(spark, names))


def build_gold(
    spark: SparkSession, wh: Warehouse | None = None, names: list[str] | None = None
) -> list[tuple[str, int]]:
    """Build the gold tables whose inputs are all among ``names`` from the silver layer.

    The shipment summary reads ``silver.fact_shipments`` directly, so its
    "last recorded carrier" follows that table's stored row order, which is
    the raw file order carried through silver.
    """
    wh = wh or Warehouse(spark)
    names = list(names or RAW_TABLES)

    def s(name: str) -> DataFrame:
        return wh.table("silver", name)

    def strict_funnel() -> DataFrame:
        enriched = funnel.web_event_enrichment(s("fact_web_events"), s("dim_product"), s("dim_sales_channel"))
        return funnel.funnel_daily_strict(funnel.session_stage_flags(enriched))

    builders = {
        "order_fulfillment": lambda: fulfillment.order_fulfillment(
            s("fact_orders"), fulfillment.shipment_rollup(s("fact_shipments"))
        ),
        "funnel_daily": strict_funnel,
        "device_health_daily": lambda: devices.device_health_daily(
            s("fact_device_telemetry"), s("dim_device"), s("dim_product")
        ),
    }
    built = [gold for gold, inputs in GOLD_INPUTS.items() if set(inputs) <= set(names)]
    return _write_all(wh, "gold", {name: builders[name]() for name in built})


def gold_layer_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Refresh what the gold tables read from the extracts, then build and report them."""
    names = sorted({name for inputs in GOLD_INPUTS.values() for name in inputs})
    load_raw(spark, extracts_dir, names)
    build_silver(spark, names)
    return _report(spark, build_gold(spark, names=names))


def refresh(spark: SparkSession, extracts_dir: str, names: list[str] | None = None) -> list[tuple[str, str, int]]:
    """Refresh raw, then silver, then gold, for all or the listed tables; per-table (layer, name, rows)."""
    wh = Warehouse(spark)
    report = [("raw", n, c) for n, c in load_raw(spark, extracts_dir, names, wh=wh)]
    report += [("silver", n, c) for n, c in build_silver(spark, names, wh=wh)]
    report += [("gold", n, c) for n, c in build_gold(spark, wh, names)]
    return report


def load_csv(spark: SparkSession, folder: str, names: list[str], wh: Warehouse) -> None:
    """Load ``<folder>/<name>.csv`` into ``raw.<name>`` for each name.

    Fields may hold line breaks. ``NA`` is a value here: the region North America.
    All files are looked up before anything is written.
    """
    tokens = tuple(t for t in DEFAULT_NA_TOKENS if t != "NA")

    def read(name: str) -> DataFrame:
        try:
            place = "_stored" if name in ORDERED_TABLES else None
            table = csv_ingest(spark, f"{folder.rstrip('/')}/{name}.csv", tokens, multiline=True, place=place)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingExtractError(f"CSV extract {name!r} not found in {folder}") from err
        return _by_place(table) if place else table

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        tables = dict(zip(names, pool.map(read, names)))
    _write_all(wh, "raw", tables)


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows and NULLs of every column of every table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("row_count"), *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(df.schema)])
        columns = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f"n{i}").alias("n"))
            for i, f in enumerate(df.schema)
        ])
        parts.append(
            counts.select("row_count", F.explode(columns).alias("c")).select(
                F.lit(name).alias("table_name"), "c.column_name", "c.column_type", "row_count",
                (F.col("row_count") - F.col("c.n")).alias("null_count"),
            )
        )
    return reduce(DataFrame.union, parts)


def csv_delivery_refresh(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Refresh all layers from a folder of CSV extracts; report what arrived in each column.

    ``names`` are the tables to load, all known extracts by default. Gold tables
    are built where all their inputs are listed.
    """
    wh = Warehouse(spark)
    names = list(names or RAW_TABLES + MORE_TABLES)
    load_csv(spark, folder, names, wh)
    build_silver(spark, names, wh)
    build_gold(spark, wh, names)
    return column_report({name: wh.table("raw", name) for name in names})


def warehouse_refresh(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Run a full refresh and report ``(layer, table_name, row_count)``."""
    return _report(spark, refresh(spark, extracts_dir), _LAYER_REPORT)


def rebuild_funnel_with_events(spark: SparkSession, wh: Warehouse | None = None) -> int:
    """Reload ``gold.funnel_daily`` with the event-count funnel from silver.

    The table keeps its schema: columns are matched by name and those the
    event funnel lacks (``purchase``) become NULL. A missing table is first
    created with the strict funnel's schema.
    """
    wh = wh or Warehouse(spark)

    def s(name: str) -> DataFrame:
        return wh.table("silver", name)

    enriched = funnel.web_event_enrichment(
        s("fact_web_events"), s("dim_product"), s("dim_sales_channel")
    )
    if not wh.exists("gold", "funnel_daily"):
        strict_schema = funnel.funnel_daily_strict(funnel.session_stage_flags(enriched)).schema
        wh.create_empty("gold", "funnel_daily", strict_schema)
    return wh.reload(funnel.funnel_daily_events(enriched), "gold", "funnel_daily")


def funnel_rebuild(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Refresh the warehouse inputs, reload the funnel with event counts, return it."""
    wh = Warehouse(spark)
    names = ["fact_web_events", "dim_product", "dim_sales_channel"]
    load_raw(spark, extracts_dir, names, wh=wh)
    build_silver(spark, names, wh=wh)
    rebuild_funnel_with_events(spark, wh)
    return wh.table("gold", "funnel_daily")


def define_mart(spark: SparkSession, view: str) -> DataFrame:
    """(Re)define one mart view over the current gold and silver tables."""
    text, tables = marts.MART_VIEWS[view]
    spark.sql(f"CREATE OR REPLACE VIEW mart.{view} AS {text.format(**tables)}")
    return spark.table(f"mart.{view}")


def publish(spark: SparkSession, wh: Warehouse | None = None) -> list[tuple[str, int]]:
    """(Re)define the eight mart views and count their rows."""
    wh = wh or Warehouse(spark)
    wh.ensure_layers()
    return [(view, define_mart(spark, view).count()) for view in marts.MART_VIEWS]


def publish_marts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Full refresh, then publish the mart views; report rows per view."""
    refresh(spark, extracts_dir)
    rows = publish(spark)
    return spark.createDataFrame(
        rows,
        StructType([StructField("view_name", StringType()), StructField("row_count", LongType())]),
    )


def mart_funnel_daily(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The funnel mart: the gold table as last written, first built (strict) where it is missing."""
    wh = Warehouse(spark)
    wh.ensure_layers()
    if not wh.exists("gold", "funnel_daily"):
        wh.write(Lineage(Extracts(spark, extracts_dir).table).funnel_daily_strict, "gold", "funnel_daily")
    return define_mart(spark, "funnel_daily")


# Business questions and previews, answered over the published marts.
QUESTIONS = {
    "revenue_by_product_type": lambda m: reports.revenue_by_product_type(m("sales_mix")),
    "return_rate_by_channel": lambda m: reports.return_rate_by_channel(m("sales_mix")),
    "late_rate_by_carrier": lambda m: reports.late_rate_by_carrier(m("shipping_sla")),
    "best_campaigns": lambda m: reports.best_campaigns(m("marketing_performance")),
    "funnel_hotspots": lambda m: reports.funnel_hotspots(m("funnel_daily")),
    "quality_hotspots": lambda m: reports.quality_hotspots(m("product_quality")),
    "worst_forecast_segments": lambda m: reports.worst_forecast_segments(m("forecast_accuracy")),
    "latest_kpi_days": lambda m: reports.latest_kpi_days(m("kpi_daily")),
    "top_sales_segments": lambda m: reports.top_sales_segments(m("sales_mix")),
    "worst_shipping_lanes": lambda m: reports.worst_shipping_lanes(m("shipping_sla")),
    "top_roas": lambda m: reports.top_roas(m("marketing_performance")),
    "data_health_report": lambda m: reports.data_health_report(m("data_health")),
}


def answer_questions(spark: SparkSession, wh: Warehouse | None = None) -> list[tuple[str, int]]:
    """Answer every question over the mart views and store each as ``mart.<question>``."""
    wh = wh or Warehouse(spark)

    def mart(name: str) -> DataFrame:
        return spark.table(f"mart.{name}")

    return [(q, wh.write(build(mart), "mart", q)) for q, build in QUESTIONS.items()]


def insights_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Refresh, publish, answer the twelve questions; report rows per question."""
    refresh(spark, extracts_dir)
    publish(spark)
    rows = answer_questions(spark)
    return spark.createDataFrame(
        rows,
        StructType([StructField("question", StringType()), StructField("row_count", LongType())]),
    )


def export_tables(spark: SparkSession, out_dir: str, wh: Warehouse | None = None) -> list[tuple[str, int]]:
    """Export every silver table and mart view as a headed CSV folder.

    Files go to ``<out_dir>/<layer>/<table>``; returns rows per export,
    keyed ``<layer>.<table>``.
    """
    wh = wh or Warehouse(spark)
    out = out_dir.rstrip("/")
    done = []
    for name in RAW_TABLES:
        if wh.exists("silver", name):
            done.append((f"silver.{name}", export_csv(wh.table("silver", name), f"{out}/silver/{name}")))
    for view in marts.MART_VIEWS:
        done.append((f"mart.{view}", export_csv(spark.table(f"mart.{view}"), f"{out}/mart/{view}")))
    return done


def csv_export(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Refresh and publish, then export silver tables and marts under the warehouse."""
    wh = Warehouse(spark)
    refresh(spark, extracts_dir)
    publish(spark, wh)
    return _report(spark, export_tables(spark, f"{wh.root}/exports", wh))
