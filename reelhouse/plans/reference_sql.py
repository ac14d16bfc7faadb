"""Reference SQL for the warehouse queries, as an independent check.

Each query has a plain SQL statement in ``plans/sql/<name>.sql`` over the
source tables (registered as views under their own names), written for
DuckDB. Warehouse tables and shared steps are SQL files too; ``query_sql``
puts every step in front of a query as a common table expression, so one
statement computes the query from the raw sources. Tests run the statement
in DuckDB and compare it with the Spark job's result.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

# Steps in dependency order: each may refer to the ones before it.
STEPS: tuple[str, ...] = (
    "dim_date",
    "address_flat",
    "dim_location",
    "location_map",
    "current_renter",
    "dim_customer",
    "customer_versions",
    "customer_scd2",
    "dim_language",
    "dim_category",
    "dim_actor",
    "film_category_pair",
    "primary_category",
    "dim_film",
    "bridge_film_actor",
    "dim_store",
    "dim_staff",
    "final_rental",
    "kept_payment",
    "fact_rental",
    "payment_mapping",
    "fact_payment",
    "constraint_check",
)


@cache
def sql_text(name: str) -> str:
    """The SQL statement of one step or query."""
    return resources.files("reelhouse.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all SQL statements shipped with the package."""
    folder = resources.files("reelhouse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def query_sql(name: str) -> str:
    """One self-contained statement computing ``name`` from the source tables."""
    body = sql_text(name)
    ctes = [f"{step} AS (\n{sql_text(step)}\n)" for step in STEPS if step != name]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS {name}_result"
