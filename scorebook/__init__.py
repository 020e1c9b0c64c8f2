"""scorebook: baseball play-by-play event files turned into typed, SQL-ready tables on Spark.

Event files are headerless, ragged CSV where line order is data: a record belongs to the
game of the latest ``id`` line above it in the same file. The package stages every line
into a tagged record (game id and an order-preserving record id), builds seven typed tables
from that staging, and publishes them as Parquet, SQL views or JDBC tables. Every step is a
DataFrame transformation whose result does not depend on partitioning or input row order.

Layout:

* ``functions``  column expressions: CSV field parsing, lenient casts, text decoding
* ``operators``  reusable DataFrame operators: forward fill, prefix offsets, pivot, frames
* ``sources``    readers for landed lines, event-file directories and zip archives
* ``plans``      staging, the seven table builders, reports and data-quality checks
* ``sinks``      Parquet/view publishing and JDBC export
* ``streaming``  incremental versions of staging and of the derived tables
* ``jobs``       ready-to-run jobs over a folder of landed tables
"""

__version__ = "0.1.0"
