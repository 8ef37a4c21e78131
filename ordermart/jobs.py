"""Runnable jobs: each takes a Spark session and the folder of raw tables.

The warehouse is built once per session and state of the raw tables:
dimensions are written first and read back, the fact is built from what was
written, and every report reads the written tables. Each run writes to a
folder of its own under ``ordermart.session.output_root``; when all of it is
written, a pointer makes it the current version.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import columns
from ordermart.plans import audits, behaviour, conform, current_orders, entities, kpis, names, near_names, reporting, staging, teams, warehouse
from ordermart.session import (PARTS, PARTS_SCHEMA, hash_small_partitions, materialize, output_root, publish, published, run_folder,
                               scratch_scope, spread_shuffles)
from ordermart.sources.csv import scan_csv_strings, scan_csv_typed, sink_csv
from ordermart.sources.files import content_stamp
from ordermart.sources.jdbc import land_database_tables
from ordermart.sources.tables import RAW_SCHEMAS, RawTables, table_path
from ordermart.sources.workbooks import land_workbooks

FACT_SCHEMA = (
    "fact_key long, orderid string, source string, orderdate timestamp_ntz, orderdate_key int, "
    "shippeddate timestamp_ntz, shippeddate_key int, customer_key long, employee_key long, "
    "delivered int, freight double, company_norm string, employee_norm string"
)

DATABASE_TABLES = ["db_customers", "db_employees", "db_orders"]
WAREHOUSE_TABLES = ["dim_customers", "dim_employees", "dim_temps", "fact_orders"]

_lock = threading.Lock()
_built: dict[tuple[str, str, str], tuple[object, "Warehouse"]] = {}


def _write(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


class Warehouse:
    """The written warehouse tables of one build, each read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}")
        return self._frames[name]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and read it back in the same schema."""
        path = f"{self.root}/{name}"
        _write(df, path)
        self._frames[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._frames[name]

    @property
    def dim_customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def dim_employees(self) -> DataFrame:
        return self.table("dim_employees")

    @property
    def dim_temps(self) -> DataFrame:
        return self.table("dim_temps")

    @property
    def fact_orders(self) -> DataFrame:
        return warehouse.fact_orders(self.table("fact_orders"))

    @property
    def key_resolution(self) -> DataFrame:
        """The fact with how each party key was found, as the build recorded it."""
        return self.table("fact_orders")


def write_warehouse(spark: SparkSession, source_root: str, out_root: str,
                    as_of: dt.date | None = None, id_fallback: bool = True) -> Warehouse:
    """Build the four warehouse tables in the new folder ``out_root``.

    Each dimension is written once and read back; the fact is resolved
    against the written dimensions, so the published fact and dimensions
    always belong together. The written fact also keeps how each party key was
    found. A rerun, also after a stop, gives the same tables.
    """
    raw = RawTables(spark, source_root)
    wh = Warehouse(spark, out_root)
    spread_shuffles(spark, sum(table[1][0] for table in _raw_state(spark, source_root) if table))
    hash_small_partitions(spark)
    # Intermediate tables live only until the four published tables exist.
    with scratch_scope(spark):
        dim_c = wh.write("dim_customers", warehouse.dim_customers(raw.db_customers, raw.wb_customers))
        dim_e = wh.write("dim_employees", warehouse.dim_employees(raw.db_employees, raw.wb_employees))
        dim_t = wh.write("dim_temps", warehouse.dim_temps(raw.db_orders, raw.wb_orders, as_of))
        resolved = warehouse.resolve_orders(raw.db_orders, raw.wb_orders, raw.db_customers, raw.db_employees,
                                            dim_c, dim_e, dim_t, id_fallback)
        wh.write("fact_orders", resolved.select(*warehouse.FACT_COLUMNS, "customer_via", "employee_via"))
    return wh


def _raw_state(spark: SparkSession, root: str) -> object:
    paths = [table_path(spark, root, name) for name in RAW_SCHEMAS]
    return [path and (path, content_stamp(spark, path)) for path in paths]


def _new_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Build, publish and remember a warehouse over the raw tables as they are now."""
    state = _raw_state(spark, root)
    wh = write_warehouse(spark, root, run_folder(spark, root))
    publish(spark, root, "warehouse", wh.root)
    _built[(spark.sparkContext.applicationId, root, output_root(spark, root))] = state, wh
    return wh


def built_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse over ``root``, built on first use and again when the raw tables have changed."""
    with _lock:
        state, wh = _built.get((spark.sparkContext.applicationId, root, output_root(spark, root)), (None, None))
        return wh if wh is not None and state == _raw_state(spark, root) else _new_warehouse(spark, root)


# ------------------------------------------------------------------ warehouse

def refresh_from_sources(spark: SparkSession, url: str, options: Mapping[str, str], workbooks: str, raw_root: str,
                         partition_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Land the sales database and the office workbooks in ``raw_root``, build the warehouse from them and return its fact.

    ``url`` and ``options`` reach the database, which holds the tables
    ``db_customers``, ``db_employees`` and ``db_orders``; ``workbooks`` is a folder
    of .xlsx files. Nothing but the landed tables is read by the build, and the
    fact is published together with its dimensions.
    """
    land_database_tables(spark, url, DATABASE_TABLES, raw_root, options, partition_columns)
    land_workbooks(spark, workbooks, raw_root)
    with _lock:
        return _new_warehouse(spark, raw_root).fact_orders


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four warehouse tables and report each one's row count."""
    with _lock:
        wh = _new_warehouse(spark, root)
    rows = [(name, wh.table(name).count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return built_warehouse(spark, root).dim_customers


def dim_employees(spark: SparkSession, root: str) -> DataFrame:
    return built_warehouse(spark, root).dim_employees


def dim_temps(spark: SparkSession, root: str) -> DataFrame:
    return built_warehouse(spark, root).dim_temps


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return built_warehouse(spark, root).fact_orders


def order_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return warehouse.order_date_bounds(raw.db_orders, raw.wb_orders)


def order_party_names(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return warehouse.order_party_names(raw.db_orders, raw.db_customers, raw.db_employees)


def order_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    resolution = built_warehouse(spark, root).key_resolution
    return resolution.select("fact_key", "source", "company_norm", "customer_key", F.col("customer_via").alias("via"))


def order_employee_keys(spark: SparkSession, root: str) -> DataFrame:
    resolution = built_warehouse(spark, root).key_resolution
    return resolution.select("fact_key", "source", "employee_norm", "employee_key", F.col("employee_via").alias("via"))


def order_date_keys(spark: SparkSession, root: str) -> DataFrame:
    fact = built_warehouse(spark, root).fact_orders
    return fact.select("fact_key", "orderdate", "orderdate_key", "shippeddate", "shippeddate_key")


# ----------------------------------------------------------------------- KPIs

def kpi_global(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_global(built_warehouse(spark, root).fact_orders)


def kpi_by_country(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return kpis.kpi_by_country(wh.fact_orders, wh.dim_customers)


def kpi_by_employee(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return kpis.kpi_by_employee(wh.fact_orders, wh.dim_employees)


def kpi_by_month(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_by_month(built_warehouse(spark, root).fact_orders)


def kpi_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return kpis.kpi_by_country_month(wh.fact_orders, wh.dim_customers)


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_by_orders(kpi_by_country(spark, root), "country")


def top_employees(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_by_orders(kpi_by_employee(spark, root), "employee_name")


# ------------------------------------------------------------------ reporting

def star_view(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.star_view(wh.fact_orders, wh.dim_customers, wh.dim_employees, wh.dim_temps)


def orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.orders_per_day(wh.fact_orders, wh.dim_temps)


def orders_per_employee(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.orders_per_employee(wh.fact_orders, wh.dim_employees)


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.orders_per_customer(wh.fact_orders, wh.dim_customers)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reporting.status_counts(built_warehouse(spark, root).fact_orders)


def status_share(spark: SparkSession, root: str) -> DataFrame:
    return reporting.status_share(built_warehouse(spark, root).fact_orders)


def region_share(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.region_share(wh.fact_orders, wh.dim_customers)


def region_employee_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.region_employee_counts(wh.fact_orders, wh.dim_customers, wh.dim_employees)


def cube_points(spark: SparkSession, root: str) -> DataFrame:
    return reporting.cube_points(star_view(spark, root))


def olap_cube(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return reporting.olap_cube(wh.fact_orders, wh.dim_customers, wh.dim_employees, wh.dim_temps)


# ------------------------------------------------------------ conform, union

def conform_customers_sql(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_customers_sql(RawTables(spark, root).db_customers)


def conform_customers_excel(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_customers_excel(RawTables(spark, root).wb_customers)


def conform_employees_sql(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_employees_sql(RawTables(spark, root).db_employees)


def conform_employees_excel(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_employees_excel(RawTables(spark, root).wb_employees)


def conform_orders_sql(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_orders_sql(RawTables(spark, root).db_orders)


def conform_orders_excel(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_orders_excel(RawTables(spark, root).wb_orders)


def union_customer_sources(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return conform.union_customer_sources(raw.db_customers, raw.wb_customers)


def union_employee_sources(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return conform.union_employee_sources(raw.db_employees, raw.wb_employees)


def company_match_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return names.company_match_keys(raw.db_customers, raw.wb_customers)


def employee_match_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return names.employee_match_keys(raw.db_employees, raw.wb_employees)


# ------------------------------------------------------- staging, consolidation

STAGED_TABLES = ["customers_norm", "employees_norm", "orders_norm"]
CONSOLIDATED_TABLES = ["customers_all", "employees_all", "orders_all"]


def _written(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write and publish one table of its own and read it back."""
    path = f"{run_folder(spark, root)}/{name}"
    _write(df, path)
    publish(spark, root, name, path)
    return spark.read.schema(df.schema).parquet(path)


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, staging.stage_customers(RawTables(spark, root).wb_customers), root, "customers_norm")


def stage_employees(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, staging.stage_employees(RawTables(spark, root).wb_employees), root, "employees_norm")


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, staging.stage_orders(RawTables(spark, root).wb_orders), root, "orders_norm")


def consolidate_customers(spark: SparkSession, root: str, staged: DataFrame | None = None) -> DataFrame:
    """Write customers_all: raw database customers stacked on the staged workbook customers."""
    raw = RawTables(spark, root)
    staged = staging.stage_customers(raw.wb_customers) if staged is None else staged
    return _written(spark, staging.consolidate_customers(raw.db_customers, staged), root, "customers_all")


def consolidate_employees(spark: SparkSession, root: str, staged: DataFrame | None = None) -> DataFrame:
    """Write employees_all: raw database employees stacked on the staged workbook employees."""
    raw = RawTables(spark, root)
    staged = staging.stage_employees(raw.wb_employees) if staged is None else staged
    return _written(spark, staging.consolidate_employees(raw.db_employees, staged), root, "employees_all")


def consolidate_orders(spark: SparkSession, root: str, staged: DataFrame | None = None) -> DataFrame:
    """Write orders_all: raw database orders stacked on the staged workbook orders."""
    raw = RawTables(spark, root)
    staged = staging.stage_orders(raw.wb_orders) if staged is None else staged
    return _written(spark, staging.consolidate_orders(raw.db_orders, staged), root, "orders_all")


# --------------------------------------------------------------------- audits

def customer_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    candidates = conform.union_customer_sources(raw.db_customers, raw.wb_customers)
    return audits.customer_duplicate_groups(candidates, built_warehouse(spark, root).dim_customers)


def employee_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    candidates = conform.union_employee_sources(raw.db_employees, raw.wb_employees)
    return audits.employee_duplicate_groups(candidates, built_warehouse(spark, root).dim_employees)


def orders_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.orders_missing_keys(built_warehouse(spark, root).fact_orders)


def id_fallback_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return audits.id_fallback_audit(wh.key_resolution, wh.dim_customers, wh.dim_employees)


def shipments_outside_calendar(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    _, last_day = warehouse.calendar_bounds(wh.dim_temps)
    return audits.shipments_outside_calendar(wh.fact_orders, last_day)


def parse_failures_by_source(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return audits.parse_failures_by_source(raw.db_orders, raw.wb_orders)


# ------------------------------------------------------------ publish, refresh

# Saved summaries and their group keys.
SUMMARIES = {"orders_by_country": "country", "orders_by_employee": "employee_name", "orders_by_month": "period"}


def _summary_frames(wh: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    fact = wh.fact_orders
    return {
        "orders_by_country": ("country", kpis.kpi_by_country(fact, wh.dim_customers)),
        "orders_by_employee": ("employee_name", kpis.kpi_by_employee(fact, wh.dim_employees)),
        "orders_by_month": ("period", kpis.kpi_by_month(fact)),
    }


def write_summaries(wh: Warehouse, out_root: str) -> dict[str, str] | None:
    """Save the three delivery summaries as headed CSV, unless the fact is empty.

    Each summary is sorted by its key, over as many files as its size needs.
    """
    if wh.fact_orders.isEmpty():
        return None
    paths = {}
    for name, (key, df) in _summary_frames(wh).items():
        path = f"{out_root}/kpi_summaries/{name}"
        sink_csv(kpis.sort_summary(df, key), path)
        paths[name] = path
    return paths


def publish_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Write the three summaries and return them stacked (nothing when the fact is empty)."""
    wh = built_warehouse(spark, root)
    schema = "summary string, group_key string, total_orders long, delivered long, not_delivered long"
    out = run_folder(spark, root)
    paths = write_summaries(wh, out)
    if paths is None:
        return spark.createDataFrame([], schema)
    publish(spark, root, "kpi_summaries", f"{out}/kpi_summaries")
    frames = []
    for name, path in paths.items():
        key = SUMMARIES[name]
        back = read_summary(spark, path)
        frames.append(back.select(F.lit(name).alias("summary"), F.col(key).alias("group_key"), *kpis.MEASURES))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _dashboard_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """The tables behind the dashboard, by name."""
    fact, customers, employees, days = wh.fact_orders, wh.dim_customers, wh.dim_employees, wh.dim_temps
    return {
        "kpi_global": kpis.kpi_global(fact),
        "orders_per_day": reporting.orders_per_day(fact, days),
        "orders_per_employee": reporting.orders_per_employee(fact, employees),
        "orders_per_customer": reporting.orders_per_customer(fact, customers),
        "status_share": reporting.status_share(fact),
        "region_share": reporting.region_share(fact, customers),
        "status_counts": reporting.status_counts(fact),
        "region_employee_counts": reporting.region_employee_counts(fact, customers, employees),
        "cube_points": reporting.cube_points(reporting.star_view(fact, customers, employees, days)),
    }


# Columns that name a group in each counted figure of the dashboard.
FIGURES = {
    "orders_per_day": ["date"], "orders_per_employee": ["employee_name"], "orders_per_customer": ["customer_and_company"],
    "status_share": ["status"], "region_share": ["region"], "status_counts": ["status"],
    "region_employee_counts": ["region", "employee_name"],
}


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine dashboard tables from one state of the warehouse, publish them together and return the counted figures stacked."""
    wh, folder = built_warehouse(spark, root), run_folder(spark, root)
    written = {}
    for name, df in _dashboard_frames(wh).items():
        _write(df, f"{folder}/{name}")
        written[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    publish(spark, root, "dashboard", folder)
    figures = [written[name].select(
        F.lit(name).alias("figure"), F.col(group[0]).cast("string").alias("category"),
        (F.col(group[1]) if len(group) > 1 else F.lit(None).cast("string")).alias("series"), F.col("orders").cast("long").alias("orders"))
        for name, group in FIGURES.items()]
    return columns.union_sources(*figures)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved summary back with its measures as long."""
    df = scan_csv_strings(spark, path)
    return df.select(*[F.col(c).cast("long").alias(c) if c in kpis.MEASURES else F.col(c) for c in df.columns])


def sink_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the employee summary as CSV and read it back as written."""
    path = f"{run_folder(spark, root)}/orders_by_employee"
    sink_csv(kpi_by_employee(spark, root), path)
    return read_summary(spark, path)


def scan_csv_typed_fact(spark: SparkSession, path: str) -> DataFrame:
    """Reload a fact table written as CSV with its declared schema."""
    return scan_csv_typed(spark, path, FACT_SCHEMA)


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stage, consolidate, build the warehouse and publish, reporting rows per output."""
    counts: list[tuple[str, int]] = []
    staged = {}
    for name, job in [("customers_norm", stage_customers), ("employees_norm", stage_employees),
                      ("orders_norm", stage_orders)]:
        staged[name] = job(spark, root)
        counts.append((name, staged[name].count()))
    # The consolidated stacks read the staged tables just written.
    for name, job, source in [("customers_all", consolidate_customers, "customers_norm"),
                              ("employees_all", consolidate_employees, "employees_norm"),
                              ("orders_all", consolidate_orders, "orders_norm")]:
        counts.append((name, job(spark, root, staged[source]).count()))
    with _lock:
        wh = _new_warehouse(spark, root)
    counts += [(name, wh.table(name).count()) for name in WAREHOUSE_TABLES]
    out = run_folder(spark, root)
    paths = write_summaries(wh, out) or {}
    if paths:
        publish(spark, root, "kpi_summaries", f"{out}/kpi_summaries")
    counts += [(name, read_summary(spark, paths[name]).count() if name in paths else 0) for name in SUMMARIES]
    return spark.createDataFrame(counts, "output_name string, row_count long")


# ------------------------------------------------------ entities, estimates

def customer_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return entities.customer_entity_clusters(raw.db_customers, raw.wb_customers)


def employee_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return entities.employee_entity_clusters(raw.db_employees, raw.wb_employees)


def approx_active_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return entities.approx_active_customers_by_month(built_warehouse(spark, root).fact_orders)


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return entities.approx_lead_time_quantiles(wh.fact_orders, wh.dim_customers)


# --------------------------------------------------------- column operators

# Alias spec for workbook customers: per output, aliases in precedence order
# and the constant used when none exists.
WORKBOOK_CUSTOMER_ALIASES = {
    "customerid": (["ID", "Id", "id"], None),
    "companyname": (["Company", "company", "last_name"], ""),
    "region": (["State/Province", "State", "state_province"], ""),
    "phone": (["Business Phone", "business_phone"], ""),
    "fax": (["Fax Number"], ""),
    "country": (["Country/Region", "Country"], ""),
}


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Workbook customers resolved through the alias spec, with load_seq kept."""
    wb = RawTables(spark, root).wb_customers
    spec = {**WORKBOOK_CUSTOMER_ALIASES, "load_seq": (["load_seq"], None)}
    out = columns.resolve_columns(wb, spec)
    return out.withColumn("load_seq", F.col("load_seq").cast("long"))


# ---------------------------------------------------------- further views

def freight_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return kpis.freight_by_country_month(wh.fact_orders, wh.dim_customers)


def kpi_by_ship_country(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return kpis.kpi_by_ship_country(raw.db_orders, raw.wb_orders)


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrivals_by_month(RawTables(spark, root).db_orders)


def on_time_by_shipper(spark: SparkSession, root: str) -> DataFrame:
    return kpis.on_time_by_shipper(RawTables(spark, root).db_orders)


def manager_rollup(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return teams.manager_rollup(raw.db_employees, raw.db_orders)


def customer_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_names.customer_near_duplicates(built_warehouse(spark, root).dim_customers)


def suggest_order_customers(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return near_names.suggest_order_customers(wh.fact_orders, wh.dim_customers)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.customer_retention(built_warehouse(spark, root).fact_orders)


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    wh = built_warehouse(spark, root)
    return behaviour.open_orders_by_day(wh.fact_orders, wh.dim_customers, *warehouse.calendar_bounds(wh.dim_temps))


def late_shipment_risk(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.late_shipment_risk(RawTables(spark, root).db_orders)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every state of every database order as the table order_history."""
    return _written(spark, behaviour.order_history(RawTables(spark, root).db_orders), root, "order_history")


def golden_customers(spark: SparkSession, root: str) -> DataFrame:
    raw, wh = RawTables(spark, root), built_warehouse(spark, root)
    return entities.golden_customers(conform.union_customer_sources(raw.db_customers, raw.wb_customers),
                                     customer_entity_clusters(spark, root), wh.fact_orders, wh.dim_customers)


# ------------------------------------------------------- incremental orders

def _order_parts(spark: SparkSession, stored: str | None) -> dict[int, str]:
    """The folder of each part of the stored orders; a part holds a million order numbers."""
    return dict(map(tuple, spark.read.schema(PARTS_SCHEMA).parquet(f"{stored}/{PARTS}").collect())) if stored else {}


def _read_orders(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    found = list(folders)
    return spark.read.schema(current_orders.ORDERS_SCHEMA).parquet(*found) if found else spark.createDataFrame([], current_orders.ORDERS_SCHEMA)


def merge_order_load(spark: SparkSession, root: str, load: DataFrame, stored: str | None,
                     part_orders: int = current_orders.PART_ORDERS) -> str:
    """Merge one load of named orders into the tables in folder ``stored`` and publish the result.

    The parts of orders that the load touches and all customer keys are written
    to a new folder, with a list of where every part lies. They become current
    together; the folder's path is returned. A stop leaves the earlier version
    current. ``part_orders`` must stay the same from load to load.
    """
    folder, parts, part = run_folder(spark, root), _order_parts(spark, stored), current_orders.part_of("orderid", part_orders)
    keys = spark.read.schema(current_orders.CUSTOMER_KEYS_SCHEMA).parquet(f"{stored}/customer_keys") if stored \
        else spark.createDataFrame([], current_orders.CUSTOMER_KEYS_SCHEMA)
    with scratch_scope(spark):
        _write(current_orders.merge_customer_keys(keys, load), f"{folder}/customer_keys")
        touched = [n for (n,) in load.select(part).distinct().collect()]
        merged = current_orders.merge_orders(_read_orders(spark, [parts[n] for n in touched if n in parts]), load)
        merged.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{folder}/orders_current")
        parts |= {n: f"{folder}/orders_current/part={n}" for n in touched}
        _write(spark.createDataFrame(list(parts.items()), PARTS_SCHEMA).coalesce(1), f"{folder}/{PARTS}")
    publish(spark, root, "orders_current", folder)
    return folder


def incremental_orders(spark: SparkSession, root: str) -> DataFrame:
    """Merge the database orders into the stored current orders, one load per year of arrival, oldest first."""
    raw = RawTables(spark, root)
    stored = published(spark, root, "orders_current")
    with scratch_scope(spark):
        # Written once: each load is read several times, and naming orders sends the customers to all tasks.
        orders = materialize(current_orders.named_orders(raw.db_orders, raw.db_customers), "named-orders")
        for (year,) in sorted(orders.select(F.year("loaded_at")).distinct().collect()):
            stored = merge_order_load(spark, root, orders.where(F.year("loaded_at") == year), stored)
        if stored is None:
            stored = merge_order_load(spark, root, orders, None)
    return current_orders.current_orders(_read_orders(spark, _order_parts(spark, stored).values()),
                                         spark.read.schema(current_orders.CUSTOMER_KEYS_SCHEMA).parquet(f"{stored}/customer_keys"))
