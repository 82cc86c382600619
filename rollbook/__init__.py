"""rollbook: Spark jobs for voter rolls published as periodic full snapshots.

The package ingests raw registration and voting-history lines into dated
snapshots, consolidates snapshots into master tables, tracks when each voter
identity, address and precinct assignment was first and last seen, compares
snapshots, cuts county subsets, and reports on address occupancy.

Layers:

* ``rollbook.functions`` - column expressions (text clean-up, date labels).
* ``rollbook.sources``   - readers and writers: stored tables, raw delivery
  lines, line parsers, listing pages, versioned table store.
* ``rollbook.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``rollbook.plans``     - end-to-end jobs that read a folder of tables,
  write their outputs and return a result ``DataFrame``.
* ``rollbook.streaming`` - Structured Streaming jobs for incremental loads.
"""

__version__ = "0.1.0"
