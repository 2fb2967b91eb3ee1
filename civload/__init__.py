"""civload: load civil-service HR records from web-service responses into related tables.

The package turns landing tables of raw REST (JSON) and SOAP (XML) responses into clean
employee, course, session and participant tables, resolves foreign keys against the stored
tables, and merges the results into new table snapshots with repeatable upserts. Every step
is a Spark DataFrame plan; Python runs on executors only when calling a web service.

Layout:
    functions  Column-level rules: blanks, course-name prefixes, dates, tenure, URL keys, envelopes.
    sources    Reading stored and landing tables, choosing current responses, fetching, JDBC.
    operators  Table-level building blocks: cleaning, lookups, merges, surrogate ids.
    plans      The loads and reports, each a function of (spark, folder of tables).
    streaming  Continuous versions of the training ingest, the employee load and fetch monitoring.
"""

__all__ = ["settings"]
