"""docfold: fold normalised parent/child tables into nested documents on Spark.

The library reads a parent table and its child tables, joins them on a
composite key, folds the children into deduplicated arrays and
sub-documents, normalises dates and decimals, and upserts the documents
into a keyed store with insert/update counts and an audit trail.  Every
step is a DataFrame transformation, so Catalyst plans it and the work is
spread over the cluster.

Sub-packages:

* ``functions`` - column-level helpers (type normalisation, ordering,
  hashing draws, typed JSON).
* ``operators`` - DataFrame-to-DataFrame operators (joins, nesting,
  keyed load, data-quality reports, log analytics, sketches, generators).
* ``sources`` - reading and writing tables, stage snapshots, JDBC and the
  document sink.
* ``plans`` - end-to-end jobs built from the operators.
* ``streaming`` - Structured Streaming versions of the document jobs.
"""

from docfold.spec import POLICY_SPEC, Column, DocumentSpec, Embedded, Repeated

__all__ = ["POLICY_SPEC", "Column", "DocumentSpec", "Embedded", "Repeated"]
