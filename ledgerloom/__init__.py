"""ledgerloom: a PySpark engine for loading and checking a card-payments warehouse.

The package turns raw staging snapshots and a padded-text card feed into a
star schema with type-2 history, cleanses and enriches the feed, protects card
numbers, applies table changes as DataFrame rewrites and gates loads on
rule-driven data-quality checks.  Every job is a DataFrame transformation made
of Spark built-in functions, so Catalyst plans it and Tungsten runs it.

Subpackages:

* ``sources``   - reading and writing tables, files, JDBC and XML exports.
* ``functions`` - column expressions: trimming, parsing, hashing, masking.
* ``operators`` - reusable table operators: lookups, SCD2, upserts, quality.
* ``plans``     - the warehouse jobs and report queries built from them.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["session"]
