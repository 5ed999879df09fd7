"""shoreline: Spark jobs for a membership-and-shop business.

The package cleans and validates membership applications, routes them into
rerunnable accepted and rejected datasets with quality statistics, checks the
sales tables' constraints, ranks members and items, turns cumulative case
series into daily changes, trains and applies a price-band classifier, and
lands image uploads with a retention rule.

Layout:

* ``sources``   -- readers and writers (run folders, landed API responses).
* ``functions`` -- column-expression builders (cleaning and validation rules).
* ``operators`` -- DataFrame-to-DataFrame jobs.
* ``plans``     -- named queries over a folder of tables, ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
