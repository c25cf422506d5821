"""starloom: an order / line-item warehouse built on Spark's DataFrame, SQL, ML and streaming APIs.

Subpackages: ``sources`` (specs, typed reads, CSV, calendar, feeds), ``functions``
(column expressions), ``operators`` (reusable DataFrame operators), ``sinks``
(table writes and exports), ``plans`` (pipelines, facts, dimensions), ``streaming``,
``reports``, ``models`` and ``warehouse`` (bootstrap and catalog inspection).
"""

__version__ = "0.1.0"
