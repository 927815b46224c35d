"""Reconciliation of sales-verification calls, built on Spark DataFrames.

The package rebuilds two reporting tables from operational sources:

* the *verification detail* — one row per customer phone, holding the most
  recent verification or call record, the customer's survey answers and the
  checklist the call-centre agent filled in;
* the *master call sheet* — the legacy call sheet plus the current detail,
  with cleaned statuses, serial numbers and phones, serial match and validity
  flags, parsed dates and the registration each phone belongs to.

Sub-packages:

``functions``  Column -> Column cleaning rules (phones, names, serials, dates, documents)
``operators``  DataFrame -> DataFrame building blocks (latest per key, pivots, lookups)
``sources``    declared schemas, readers, versioned publishing and delimited export
``plans``      the pipelines and the reports built on them
``streaming``  incremental versions of the call and survey pipelines
"""

from callrecon.config import RunConfig

# Part of every stable run-folder and publish key, so output written by an
# earlier release is never taken for this one's.
__version__ = "0.1.3"

__all__ = ["RunConfig", "__version__"]
