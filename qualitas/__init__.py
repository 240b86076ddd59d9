"""qualitas: data-quality checks and monitoring as Spark jobs.

Rules are Spark ``Column`` predicates; suites of rules run in one scan, results land in
append-only audit and history logs, and the logs are graded against service-level policies.
Profiling, root-cause and customer-activity reports are ordinary DataFrames.

Packages:

* ``qualitas.functions`` - column expressions shared by every rule and report.
* ``qualitas.operators`` - rules, rule suites, SLA grading, profiling and report operators.
* ``qualitas.sources`` - table reads, raw CSV extract parsing, CSV export and log stores.
* ``qualitas.plans`` - presets, end-to-end jobs and the named queries over a table folder.
* ``qualitas.streaming`` - incremental rule counts with Structured Streaming.
"""

__version__ = "0.1.0"
