"""recontab: Spark jobs that check reported financial figures across sources.

The package registers source documents by content hash, loads candidate facts
first-write-wins with lineage, repairs PDF text and lifts statement rows from
it, reconciles each figure between extraction methods, raises data-quality
flags and builds report tables.  Every job is a plain ``DataFrame`` function;
only the modules in :mod:`recontab.plans` and :mod:`recontab.streaming` write.
"""

__all__ = ["schemas"]
