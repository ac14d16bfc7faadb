"""reelhouse: a Spark-native dimensional warehouse for a movie-rental chain.

The package turns raw operational extracts (rentals, payments, customers,
films, stores, staff and their lookups) into a star schema of dimensions,
bridges and facts; keeps it current with incremental and streaming loads,
type-2 customer history and late-arriving returns; audits it with
data-quality rules, key checks and reconciliation; and answers business
questions about revenue, rentals, customers, stores, staff and late returns.

Every job is a composition of DataFrame transformations that Catalyst plans
and Spark runs in parallel; nothing is collected to the driver but counts
and small statistics.

Layout:

* ``sources``    declared schemas, readers and warehouse storage
* ``functions``  column expressions shared by the jobs (date keys, names, ...)
* ``operators``  generic warehouse operators (surrogate keys, deduplication,
                 key guards, type-2 history, upserts, drill-across, rules)
* ``plans``      the rental warehouse itself: dimension and fact builders,
                 reports, audits, data-quality rules and maintenance jobs
* ``streaming``  Structured Streaming loads that keep the warehouse current
"""

__version__ = "0.1.0"
