"""brigade: Spark jobs for a multi-branch restaurant back office.

The library turns the chain's raw exports (orders, order lines, payments, menus and
recipes, stock, dining tables, bookings, staff shifts and the log of write requests)
into reports, listings, nested documents, data-quality audits and rule-checked bulk
writes. Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job and nothing is collected to the driver.

Layout:
    sources    declared table schemas, typed loading, JSON and table sinks
    functions  column helpers: text folding, request-body parsing, ordered keys,
               distributed running totals and interval overlap joins
    operators  the reports, listings, documents, audits and write jobs
    plans      ready-to-run jobs that bind a table folder to operators
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
