"""The warehouse's data-quality rules over the raw sources.

Each rule returns a ``RuleResult`` (rows that pass on, issues logged) and is
applied to the rows the load would use: a rental's final row, a payment's
kept row, a customer's current row. ``error_log`` unions the issues of all
eleven rules into the error table.

Reference checks (does this customer, copy, film or rental exist?) are
semi- and anti-joins against the distinct ids of the referenced table, so
they shuffle each side once on the id and never fan out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import valid_email
from reelhouse.operators.dedupe import repeated_ids
from reelhouse.operators.rules import RuleResult, flag_where, issues_of, null_where, reject_where, union_issues
from reelhouse.plans.dimensions import UNCATEGORIZED, current_renters, uncategorized_films
from reelhouse.plans.facts import final_rentals, kept_payments


def _absent(df: DataFrame, column: str, reference: DataFrame, ref_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL or has no row in ``reference``."""
    ids = reference.select(F.col(ref_column).alias("_ref_id")).distinct()
    return df.join(ids, df[column] == ids["_ref_id"], "left_anti")


def _present(df: DataFrame, column: str, reference: DataFrame, ref_column: str) -> DataFrame:
    ids = reference.select(F.col(ref_column).alias("_ref_id")).distinct()
    return df.join(ids, df[column] == ids["_ref_id"], "left_semi")


def dq_rental_date(rental: DataFrame) -> RuleResult:
    """Rentals whose final row has no rental date are rejected."""
    return reject_where(final_rentals(rental), F.col("rental_date").isNull(), "dq_rental_date", "rental", "rental_id")


def dq_return_date(rental: DataFrame) -> RuleResult:
    """Returns before the rental are set to NULL (the rental counts as open)."""
    final = final_rentals(rental)
    bad = F.col("return_date") < F.col("rental_date")
    return null_where(final, bad, "return_date", "dq_return_date", "rental", "rental_id", "return_set_null")


def dq_payment_amount(payment: DataFrame) -> RuleResult:
    """Payments whose amount is missing, zero or negative are rejected (and kept for alerting)."""
    kept = kept_payments(payment)
    return reject_where(kept, F.col("amount").isNull() | (F.col("amount") <= 0), "dq_payment_amount", "payment",
                        "payment_id")


def dq_customer_ref(rental: DataFrame, payment: DataFrame, renter: DataFrame) -> tuple[RuleResult, RuleResult]:
    """Rentals and payments naming a customer missing from the customer source are rejected."""
    results = []
    for rows, table, id_column in ((final_rentals(rental), "rental", "rental_id"),
                                   (kept_payments(payment), "payment", "payment_id")):
        orphans = _absent(rows, "customer_id", renter, "customer_id")
        passed = _present(rows, "customer_id", renter, "customer_id")
        results.append(RuleResult(passed, issues_of(orphans, "dq_customer_ref", table, id_column, "rejected")))
    return results[0], results[1]


def dq_film_ref(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> RuleResult:
    """Rentals whose copy, or the copy's film, does not exist are rejected."""
    final = final_rentals(rental)
    known_copies = _present(inventory.select("inventory_id", "film_id"), "film_id", film, "film_id")
    passed = _present(final, "inventory_id", known_copies, "inventory_id")
    orphans = _absent(final, "inventory_id", known_copies, "inventory_id")
    return RuleResult(passed, issues_of(orphans, "dq_film_ref", "rental", "rental_id", "rejected"))


def dq_rental_rate(film: DataFrame) -> RuleResult:
    """Films whose rental rate is not positive are kept and flagged."""
    bad = F.col("rental_rate").isNull() | (F.col("rental_rate") <= 0)
    return flag_where(film, bad, "dq_rental_rate", "film", "film_id", "flagged", flag_column="rate_flagged")


def dq_duplicate_payments(payment: DataFrame) -> RuleResult:
    """Repeated payment ids: the earliest row passes on, the others are skipped."""
    repeated = repeated_ids(payment, ["payment_id"], exact=False)
    return RuleResult(kept_payments(payment), issues_of(repeated, "dq_duplicate_payments", "payment", "payment_id",
                                                      "skipped"))


def dq_duplicate_rentals(rental: DataFrame) -> RuleResult:
    """Rental rows sent more than once identically: one copy passes on."""
    repeated = repeated_ids(rental, ["rental_id"], exact=True)
    return RuleResult(rental.distinct(), issues_of(repeated, "dq_duplicate_rentals", "rental", "rental_id", "skipped"))


def dq_email(renter: DataFrame) -> RuleResult:
    """Current customer emails that do not look like an address are set to NULL."""
    current = current_renters(renter)
    bad = F.col("email").isNotNull() & ~valid_email("email")
    return null_where(current, bad, "email", "dq_email", "renter", "customer_id", "set_null")


def dq_film_category(film: DataFrame, category: DataFrame) -> RuleResult:
    """Films without a known category pass on with Uncategorized and are logged."""
    missing = uncategorized_films(film, category)
    flagged = film.join(missing.withColumn("_uncategorized", F.lit(True)), "film_id", "left")
    passed = flagged.withColumn(
        "category_name_default", F.when(F.col("_uncategorized"), F.lit(UNCATEGORIZED))
    ).drop("_uncategorized")
    return RuleResult(passed, issues_of(missing, "dq_film_category", "film", "film_id", "defaulted"))


def dq_payment_rental_ref(payment: DataFrame, rental: DataFrame) -> RuleResult:
    """Payments with no rental id, or one absent from the rentals, are rejected."""
    kept = kept_payments(payment)
    passed = _present(kept, "rental_id", rental, "rental_id")
    orphans = _absent(kept, "rental_id", rental, "rental_id")
    return RuleResult(passed, issues_of(orphans, "dq_payment_rental_ref", "payment", "payment_id", "rejected"))


def all_rules(sources: Mapping[str, DataFrame]) -> dict[str, list[RuleResult]]:
    rental, payment, renter = sources["rental"], sources["payment"], sources["renter"]
    film, category, inventory = sources["film"], sources["category"], sources["inventory"]
    return {
        "dq_rental_date": [dq_rental_date(rental)],
        "dq_return_date": [dq_return_date(rental)],
        "dq_payment_amount": [dq_payment_amount(payment)],
        "dq_customer_ref": list(dq_customer_ref(rental, payment, renter)),
        "dq_film_ref": [dq_film_ref(rental, inventory, film)],
        "dq_rental_rate": [dq_rental_rate(film)],
        "dq_duplicate_payments": [dq_duplicate_payments(payment)],
        "dq_duplicate_rentals": [dq_duplicate_rentals(rental)],
        "dq_email": [dq_email(renter)],
        "dq_film_category": [dq_film_category(film, category)],
        "dq_payment_rental_ref": [dq_payment_rental_ref(payment, rental)],
    }


def rule_issues(sources: Mapping[str, DataFrame], rule_id: str) -> DataFrame:
    """The issue rows of one rule."""
    return union_issues(*[r.issues for r in all_rules(sources)[rule_id]])


def error_log(sources: Mapping[str, DataFrame]) -> DataFrame:
    """The error table: issues of all eleven rules in one schema."""
    return union_issues(*[r.issues for results in all_rules(sources).values() for r in results])


# Rules that can clean the sources of a load, and the source table each one rewrites.
CLEANING_RULES = {
    "dq_rental_date": "rental",
    "dq_return_date": "rental",
    "dq_film_ref": "rental",
    "dq_payment_amount": "payment",
    "dq_payment_rental_ref": "payment",
    "dq_duplicate_payments": "payment",
    "dq_duplicate_rentals": "rental",
    "dq_email": "renter",
}


def cleaned_sources(sources: Mapping[str, DataFrame], rules: Sequence[str]) -> dict[str, DataFrame]:
    """The sources with the passing rows of the chosen rules in place of the raw rows.

    Rules apply in the order given, each to the output of the previous ones
    for its table, so a load can, for example, reject payments with no
    amount and blank returns before the rental. dq_customer_ref cleans both
    rentals and payments. Rules left out keep the default load behaviour.
    """
    out = dict(sources)
    for rule in rules:
        if rule == "dq_customer_ref":
            rentals, payments = dq_customer_ref(out["rental"], out["payment"], out["renter"])
            out["rental"], out["payment"] = rentals.passed, payments.passed
            continue
        table = CLEANING_RULES[rule]
        if rule == "dq_film_ref":
            result = dq_film_ref(out["rental"], out["inventory"], out["film"])
        elif rule == "dq_payment_rental_ref":
            result = dq_payment_rental_ref(out["payment"], out["rental"])
        else:
            result = globals()[rule](out[table])
        out[table] = result.passed.select(*sources[table].columns)
    return out
