"""The rental warehouse as a set of lazily built DataFrames.

``Warehouse`` wires the builders of ``dimensions`` and ``facts`` together
over one set of source tables. Each table is defined once and shared, so a
report that touches several tables gets one plan in which every dimension
and fact appears once; Spark can then reuse exchanges between them.
Nothing runs until an action is called on a table or on a report over it.

A ``Warehouse`` can also be opened over tables already written by
``plans.load.full_refresh`` (``Warehouse.from_tables``), so reports read
the stored warehouse instead of rebuilding it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.keys import with_lasting_keys
from reelhouse.plans import dimensions as D
from reelhouse.plans import facts as FX
from reelhouse.sources.readers import SourceSet
from reelhouse.sources.schemas import WAREHOUSE_TABLES


# Load order in levels: each table refers only to tables of earlier levels.
LOAD_LEVELS: tuple[tuple[str, ...], ...] = (
    ("dim_date", "dim_location", "dim_language", "dim_category", "dim_actor"),
    ("dim_customer", "dim_film", "dim_store"),
    ("bridge_film_actor", "dim_staff"),
    ("fact_rental", "fact_payment"),
)

# Dimensions whose members come and go, in build order, with their id and key
GROWING_DIMENSIONS: dict[str, tuple[str, str]] = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_film": ("film_id", "film_key"),
    "dim_store": ("store_id", "store_key"),
    "dim_staff": ("staff_id", "staff_key"),
}

DIMENSION_TABLES = tuple(name for name in WAREHOUSE_TABLES if not name.startswith("fact_"))


class Warehouse:
    """Dimensions, bridge and facts built from one set of source tables."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, DataFrame] | None = None,
        calendar_start: dt.date | None = None,
        calendar_end: dt.date | None = None,
        stored: Mapping[str, DataFrame] | None = None,
        day_count: str = "elapsed",
    ):
        """``day_count`` chooses how rental durations count days: 'elapsed'
        24-hour periods (default) or 'calendar' date differences."""
        self.spark = spark
        self.day_count = day_count
        self.sources = sources if sources is not None else {}
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._stored = dict(stored or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Warehouse":
        """A warehouse over the source tables of a folder."""
        return cls(spark, SourceSet(spark, folder), **kwargs)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """A warehouse over already built tables (for example, read back from storage)."""
        return cls(spark, None, stored=tables)

    def with_stored_dimensions(self, stored: Mapping[str, DataFrame]) -> "Warehouse":
        """A warehouse over the same sources that looks up already loaded dimensions.

        Facts and maintenance jobs built on it join the stored dimension
        tables instead of rebuilding them, as a load does after its
        dimension step.
        """
        dims = {name: stored[name] for name in DIMENSION_TABLES if name in stored}
        return type(self)(
            self.spark, self.sources, self.calendar_start, self.calendar_end, stored=dims, day_count=self.day_count
        )

    def keeping_keys(self, registry: DataFrame) -> "Warehouse":
        """This warehouse, its customers, films, stores and staff keyed as in a registry.

        ``registry`` has the columns of ``member_keys``. New members get keys
        after the largest one. Bridges and facts built from here on refer to
        these keys.
        """
        for name, (member_id, key) in GROWING_DIMENSIONS.items():
            earlier = registry.where(F.col("dimension") == name).select(
                F.col("member_id").alias(member_id), F.col("member_key").alias(key)
            )
            self.__dict__[name] = with_lasting_keys(getattr(self, name), earlier, member_id, key)
        return self

    def member_keys(self) -> DataFrame:
        """``(dimension, member_id, member_key)`` of all customers, films, stores and staff."""
        parts = [
            getattr(self, name).select(
                F.lit(name).alias("dimension"), F.col(member_id).alias("member_id"), F.col(key).alias("member_key")
            )
            for name, (member_id, key) in GROWING_DIMENSIONS.items()
        ]
        return reduce(DataFrame.union, parts)

    def _src(self, name: str) -> DataFrame:
        return self.sources[name]

    def _get(self, name: str, build):
        if name in self._stored:
            return self._stored[name]
        return build()

    # ------------------------------------------------------------ dimensions

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get(
            "dim_date",
            lambda: D.dim_date(
                self.spark,
                self._src("rental") if self.calendar_start is None or self.calendar_end is None else None,
                self._src("payment") if self.calendar_start is None or self.calendar_end is None else None,
                self.calendar_start,
                self.calendar_end,
            ),
        )

    @cached_property
    def flat_addresses(self) -> DataFrame:
        return D.flat_addresses(self._src("address"), self._src("city"))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location", lambda: D.location_dimension(self.flat_addresses))

    @cached_property
    def location_map(self) -> DataFrame:
        """(address_id, location_key) for every address the location dimension keeps."""
        return D.location_map(self.flat_addresses, self.dim_location)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: D.dim_customer(self._src("renter"), self.location_map))

    @cached_property
    def customer_map(self) -> DataFrame:
        """(customer_id, customer_key) of each customer's current version, for fact lookups."""
        return self.dim_customer.where("is_current").select("customer_id", "customer_key")

    @cached_property
    def dim_language(self) -> DataFrame:
        return self._get("dim_language", lambda: D.dim_language(self._src("film_language")))

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._get("dim_category", lambda: D.dim_category(self._src("category")))

    @cached_property
    def dim_actor(self) -> DataFrame:
        return self._get("dim_actor", lambda: D.dim_actor(self._src("actor")))

    @cached_property
    def dim_film(self) -> DataFrame:
        return self._get(
            "dim_film",
            lambda: D.dim_film(self._src("film"), self._src("category"), self.dim_language, self.dim_category),
        )

    @cached_property
    def bridge_film_actor(self) -> DataFrame:
        return self._get(
            "bridge_film_actor", lambda: D.bridge_film_actor(self._src("film_actor"), self.dim_film, self.dim_actor)
        )

    @cached_property
    def bridge_film_category(self) -> DataFrame:
        return self._get(
            "bridge_film_category",
            lambda: D.bridge_film_category(self._src("film"), self._src("category"), self.dim_film, self.dim_category),
        )

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._get(
            "dim_store", lambda: D.dim_store(self._src("store"), self._src("staff"), self.location_map)
        )

    @cached_property
    def dim_staff(self) -> DataFrame:
        return self._get("dim_staff", lambda: D.dim_staff(self._src("staff"), self.dim_store))

    # ------------------------------------------------------------ facts

    @cached_property
    def final_rentals(self) -> DataFrame:
        return FX.final_rentals(self._src("rental"))

    @cached_property
    def kept_payments(self) -> DataFrame:
        return FX.kept_payments(self._src("payment"))

    @cached_property
    def copies(self) -> DataFrame:
        """Film key, allowed days and store key of every copy, for fact lookups."""
        return FX.copy_keys(self._src("inventory"), self.dim_film, self.dim_store)

    @cached_property
    def fact_rental(self) -> DataFrame:
        return self._get(
            "fact_rental",
            lambda: FX.rental_fact_from_final(
                self.final_rentals, self._src("inventory"), self.dim_film, self.customer_map, self.dim_store,
                self.dim_staff, self.day_count, probe=self._src("rental"), copies=self.copies,
            ),
        )

    @cached_property
    def payment_mapping(self) -> DataFrame:
        return FX.payment_mapping(
            self.kept_payments, self.final_rentals, self._src("inventory"), self.dim_film, self.customer_map,
            self.dim_store, self.dim_staff, probe=self._src("payment"), copies=self.copies,
        )

    @cached_property
    def fact_payment(self) -> DataFrame:
        return self._get("fact_payment", lambda: FX.payment_fact_from_mapping(self.payment_mapping))

    @cached_property
    def unmapped_payments(self) -> DataFrame:
        return FX.unmapped_from_mapping(self.payment_mapping)

    # ------------------------------------------------------------ access

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES and name != "bridge_film_category":
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """The twelve warehouse tables in load order."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def write_level(self, level: tuple[str, ...], write: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """Write the tables of one level and continue from the written ones.

        They depend only on earlier levels; their jobs are submitted together
        so small dimension jobs share the cluster.
        """
        plans = {name: getattr(self, name) for name in level}
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            futures = {name: pool.submit(write, name, df) for name, df in plans.items()}
            written = {name: future.result() for name, future in futures.items()}
        self.__dict__.update(written)
        return written

    def write_all(self, write: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """Write the twelve tables in load order and continue from the written ones.

        ``write(name, df)`` stores a table and returns it read back. Each
        later builder then looks up the stored dimensions instead of
        recomputing them, so every table is computed once and the facts'
        plans start from Parquet. The final rental rows, which both facts
        use, and the payment mapping, which gives the fact and the dropped
        payments, are kept for the duration of the load. The dropped
        payments are written too, as ``unmapped_payments``.
        """
        written: dict[str, DataFrame] = {}
        self.final_rentals.persist()
        kept: list[DataFrame] = []
        try:
            for level in LOAD_LEVELS:
                if "fact_payment" in level:
                    # stored, its size is known: while it is small, no fact row is shuffled to find its copy
                    self.__dict__["copies"] = write("copies", self.copies)
                    # built now, over the stored dimensions, and kept for the dropped list
                    kept.append(self.payment_mapping.persist())
                written |= self.write_level(level, write)
            # the payments the fact dropped, from the same mapping, kept beside it
            self.__dict__["unmapped_payments"] = write("unmapped_payments", self.unmapped_payments)
        finally:
            self.final_rentals.unpersist()
            for df in kept:
                df.unpersist()
        return {name: written[name] for name in WAREHOUSE_TABLES}

    def register_views(self) -> None:
        """Register the twelve tables as temporary views for ad-hoc SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
