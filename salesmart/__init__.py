"""salesmart: a Spark-native retail sales lakehouse.

Raw point-of-sale feeds (products, customers, stores, transactions) are landed
as bronze tables, cleaned into silver tables, joined into one wide sales table
and summarised into gold reporting tables.  Every step is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own expressions,
so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``functions`` - column expressions: text tidying, calendar parsing, exact money.
* ``operators`` - table operators: deduplication, key checks, defaults, ranking.
* ``sources``   - fixed raw schemas, raw readers, table storage and load stamps.
* ``plans``     - the retail model: silver cleaners, gold marts, reports, audits
  and the layer jobs.
* ``streaming`` - Structured Streaming versions of the landing and cleaning jobs.
"""

__version__ = "0.1.0"
