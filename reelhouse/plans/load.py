"""Whole-warehouse loads.

``full_refresh`` reads the 13 sources with their declared schemas, builds
every dimension, the bridge and both facts from scratch into a new stored
version (dimensions first, facts last), publishes it and reports row counts.
``staged_load`` does the same into a staging version, audits it against the
declared constraints, and publishes it only if every check is clean.

All loads of one source folder, the automatic ones of reports included, write
versions of one warehouse, which ``live_warehouse`` reads. A version notes the
snapshot of source files it was loaded from (paths, sizes, modification
times), so unchanged sources are not loaded again, and it holds the registry
of surrogate keys: every load gives known customers, films, stores and staff
their old keys, and new ones the keys after the largest. The stored tables
also cut the lineage of everything built on them, so a lost executor
recomputes from Parquet, not from the raw extracts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from reelhouse.operators.keys import salted_lookup
from reelhouse.plans.audits import constraint_check, table_row_counts
from reelhouse.plans.warehouse import Warehouse
from reelhouse.session import checkpoint_dir
from reelhouse.sources.readers import SourceSet, table_path
from reelhouse.sources.schemas import SOURCE_TABLES, WAREHOUSE_TABLES
from reelhouse.sources.storage import FileSystem, WarehouseStore

log = logging.getLogger(__name__)

#: In a version: the source snapshot it holds, and how its members were numbered.
LOADED = "_LOADED"
#: Keys given anew in order of the ids, kept from earlier loads, or kept since an appending load.
FRESH, KEPT, APPENDED = "fresh", "kept", "appended"
#: The registry of surrogate keys: dimension, member_id, member_key.
REGISTRY = "member_keys"


def _sources(spark: SparkSession, source_dir: str) -> SourceSet:
    """All 13 sources, each read with its declared schema (a mismatch fails here)."""
    sources = SourceSet(spark, source_dir)
    for table in SOURCE_TABLES:
        sources[table]
    return sources


def builder_version() -> str:
    """A digest of the code that decides what the warehouse tables contain.

    Loads are stored per source snapshot and per builder version, so a
    change to a builder never serves tables built by the old code.
    """
    from importlib import resources

    digest = hashlib.sha256()
    package = resources.files("reelhouse")
    for module in BUILDER_MODULES:
        digest.update(package.joinpath(module).read_bytes())
    return digest.hexdigest()[:12]


BUILDER_MODULES = (
    "functions/columns.py",
    "operators/dedupe.py",
    "operators/keys.py",
    "plans/dimensions.py",
    "plans/facts.py",
    "plans/warehouse.py",
    "sources/readers.py",
    "sources/schemas.py",
    "sources/storage.py",
)


def snapshot_name(spark: SparkSession, source_dir: str) -> str:
    """Names the present source files and the code that builds tables from them."""
    fs = FileSystem(spark, source_dir)
    return f"{fs.fingerprint([table_path(source_dir, t) for t in SOURCE_TABLES])}-{builder_version()}"


def folder_state(spark: SparkSession, source_dir: str) -> str:
    """Where jobs keep what lasts between runs over one source folder."""
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:24]
    return f"{checkpoint_dir(spark).rstrip('/')}/reelhouse/folders/{name}"


def live_store(spark: SparkSession, source_dir: str) -> WarehouseStore:
    """The store to which all loads of one source folder publish."""
    return WarehouseStore(spark, f"{folder_state(spark, source_dir)}/warehouse")


def loaded_from(store: WarehouseStore, version: str | None) -> tuple[str, str]:
    """The snapshot that a version holds and how its members were numbered; empty without a version."""
    if version is None:
        return "", ""
    snapshot, _, numbering = store.fs.read_text(f"{store.root}/{version}/{LOADED}").partition(" ")
    return snapshot, numbering


def registered(w: Warehouse, registry: DataFrame | None) -> DataFrame:
    """The registry after a load of ``w``; members that left the sources stay in it."""
    members = w.member_keys()
    if registry is None:
        return members
    return members.union(registry.join(members, ["dimension", "member_id"], "left_anti"))


def load_into(store: WarehouseStore, w: Warehouse, snapshot: str, earlier: str | None = None, numbering: str = "") -> str:
    """Write the twelve tables of ``w`` as a new unpublished version of ``store``.

    Members registered in the version ``earlier`` keep their keys. If any
    build fails (an unmapped required key raises inside the job), the partly
    written version is removed and the error propagates.
    """
    version = store.new_version()
    registry = store.read_version(earlier, [REGISTRY])[REGISTRY] if earlier else None
    try:
        if registry is not None:
            w.keeping_keys(registry)
        w.write_all(lambda name, df: store.write_table(version, name, df))
        store.write_table(version, REGISTRY, registered(w, registry))
        store.fs.touch(f"{store.root}/{version}/{LOADED}", f"{snapshot} {numbering or (KEPT if earlier else FRESH)}")
    except Exception:
        store.discard(version)
        raise
    return version


def _next_load(store: WarehouseStore, w: Warehouse, snapshot: str) -> str:
    """``w`` as an unpublished version after the live one, whose keys it keeps."""
    earlier = store.live_version()
    _, numbering = loaded_from(store, earlier)
    return load_into(store, w, snapshot, earlier, APPENDED if numbering == APPENDED else "")


def dropped_payment_count(store: WarehouseStore, version: str) -> int:
    """Payments the load dropped for a missing key, from the stored list of them."""
    return store.read_version(version, ["unmapped_payments"])["unmapped_payments"].count()


def full_refresh(spark: SparkSession, source_dir: str, store: WarehouseStore | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the sources and publish it.

    Returns (table_name, row_count) over the published tables, which are
    also registered as temporary views for ad-hoc SQL. The number of
    payments dropped for a missing key is logged. By default the warehouse
    is published where reports of this source folder find it.
    """
    store = store or live_store(spark, source_dir)
    version = _next_load(store, Warehouse(spark, _sources(spark, source_dir)), snapshot_name(spark, source_dir))
    store.publish(version)
    stored = store.read_version(version)
    # a warning, since it shows without any logging set up
    log.warning("full_refresh: published %s; %d payments dropped for a missing key", version,
                dropped_payment_count(store, version))
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    return table_row_counts(stored)


def staged_load(spark: SparkSession, source_dir: str, store: WarehouseStore | None = None) -> DataFrame:
    """Build into staging, audit, and publish only when every check is clean.

    Returns the constraint audit of the staged tables with a ``published``
    flag. When the audit finds violations, or a build fails on an unmapped
    key (then no rows are returned), the live warehouse stays as it was.
    """
    store = store or live_store(spark, source_dir)
    snapshot = snapshot_name(spark, source_dir)
    schema = "table_name string, kind string, column_name string, detail string, violations bigint, published boolean"
    try:
        version = _next_load(store, Warehouse(spark, _sources(spark, source_dir)), snapshot)
    except CapturedException as err:
        # only a key guard's own error means bad data; anything else is a failure
        if "USER_RAISED_EXCEPTION" not in str(err):
            raise
        _reject(store, snapshot)
        log.warning("staged_load: build failed, live warehouse unchanged: %s", err)
        return spark.createDataFrame([], schema)
    staged = store.read_version(version)
    # one row per declared constraint: a bounded, small result
    checks = constraint_check(staged).collect()
    clean = all(row["violations"] == 0 for row in checks)
    if clean:
        store.publish(version)
    else:
        store.discard(version)
        _reject(store, snapshot)
    return spark.createDataFrame([(*row, clean) for row in checks], schema)


def _rejected(store: WarehouseStore, snapshot: str) -> str:
    """The mark of a snapshot that failed the audit and must not go live unaudited."""
    return f"{store.root}/rejected-{snapshot}"


def _reject(store: WarehouseStore, snapshot: str) -> None:
    if not store.fs.exists(_rejected(store, snapshot)):
        store.fs.touch(_rejected(store, snapshot))


def live_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that the newest load of a source folder left, loaded now if its sources changed since.

    A snapshot that a staged load rejected is not published here: reports go on
    with the last published load of the folder. Where there is none, they are
    computed from the sources and nothing goes live.
    """
    store, sources, snapshot = live_store(spark, source_dir), SourceSet(spark, source_dir), snapshot_name(spark, source_dir)
    version = store.live_version()
    if loaded_from(store, version)[0] != snapshot:
        if not store.fs.exists(_rejected(store, snapshot)):
            version = _next_load(store, Warehouse(spark, sources), snapshot)
            store.publish(version)
        elif version is None:
            return Warehouse(spark, sources)
    return Warehouse(spark, sources, stored=store.read_version(version))


def fresh_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse with all members numbered anew, in order of their ids.

    It is the live one unless that has kept keys of earlier loads; then the
    tables are built from the sources when used.
    """
    live = live_warehouse(spark, source_dir)
    store = live_store(spark, source_dir)
    if loaded_from(store, store.live_version()) == (snapshot_name(spark, source_dir), FRESH):
        return live
    return Warehouse(spark, live.sources)


# ---------------------------------------------------------------- appending loads

DEFAULT_FIRST_LOAD_CUT = dt.datetime(2024, 7, 1)


def sources_before(sources: SourceSet, cut: dt.datetime) -> dict[str, DataFrame]:
    """The sources as a load before ``cut`` would have read them.

    Rentals of customers not known by then wait for a later load; those of
    unknown films, and payments that cannot be mapped, are left out anyway.
    """
    found = {name: sources[name] for name in SOURCE_TABLES}
    for name in ("renter", "film", "rental", "payment"):
        found[name] = found[name].where(F.col("last_update") < F.lit(cut))
    known = found["renter"].select("customer_id", F.lit(True).alias("_known")).distinct()
    found["rental"] = salted_lookup(found["rental"], known, "customer_id", "_known").where("_known").drop("_known")
    found["film_actor"] = found["film_actor"].join(found["film"].select("film_id").distinct(), "film_id", "left_semi")
    return found


def append_load(
    spark: SparkSession, source_dir: str, cut: dt.datetime = DEFAULT_FIRST_LOAD_CUT, store: WarehouseStore | None = None
) -> DataFrame:
    """Load again without emptying the warehouse: known members keep their surrogate keys.

    The first appending load of a folder starts from what the sources held
    before ``cut``, which no report sees. The next one takes everything:
    members are updated in place, new ones get the keys after the largest, and
    the new version goes live at once for all reports. From then on every load
    keeps these keys. Over unchanged sources nothing is loaded again. Returns
    each live fact row with the ids that its keys lead to.
    """
    store = store or live_store(spark, source_dir)
    sources, snapshot = _sources(spark, source_dir), snapshot_name(spark, source_dir)
    version = store.live_version()
    held, numbering = loaded_from(store, version)
    if numbering != APPENDED:
        first = load_into(store, Warehouse(spark, sources_before(sources, cut)), snapshot)
        try:
            version = load_into(store, Warehouse(spark, sources), snapshot, first, APPENDED)
        finally:
            store.discard(first)
        store.publish(version)
    elif held != snapshot:
        version = _next_load(store, Warehouse(spark, sources), snapshot)
        store.publish(version)
    live = store.read_version(version)
    for row in table_row_counts(live).collect():
        log.warning("append_load: %s has %d rows", row["table_name"], row["row_count"])
    return fact_members(live)


def fact_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with the customer, film, store and staff ids behind its keys."""
    keys = ["customer_key", "film_key", "store_key", "staff_key"]
    events = [
        tables[f"fact_{fact}"].select(F.lit(fact).alias("fact"), F.col(f"{fact}_id").alias("event_id"), *keys)
        for fact in ("rental", "payment")
    ]
    found = salted_lookup(events[0].unionByName(events[1]), tables["dim_customer"], "customer_key", "customer_id")
    for name in ("film", "store", "staff"):
        found = found.join(tables[f"dim_{name}"].select(f"{name}_key", f"{name}_id"), f"{name}_key", "left")
    return found.select(
        "fact", "event_id", "customer_id", "customer_key", "film_id", "film_key", "store_id", "staff_id"
    )
