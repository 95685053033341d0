"""starloom: warehouse and data-lake analytics as composable Spark jobs.

The package turns raw event logs, song metadata, a normalized film-rental
database, bike-share trips and web-server logs into typed staging tables,
star schemas and reports.  Every transform is a function from DataFrames to
a DataFrame so Catalyst sees the whole plan; only the readers and writers in
``starloom.sources`` touch storage.

Layout:

* ``sources``   readers and writers (Parquet, JSON, CSV, text, gzip parts,
                JDBC) and keyed table loads.
* ``functions`` column expressions: time decoding, date keys, text, log parsing.
* ``operators`` reusable relational building blocks: first-match joins,
                keyed upserts, surrogate keys, top-k, cubes, phase windows and
                data-quality checks.
* ``plans``     the domain jobs (music star, sales star, rentals, OLAP, SSB,
                bike share, web logs, text, quality reports, arrivals).
* ``streaming`` incremental, restartable loads over arriving files.
"""

__version__ = "0.1.0"
