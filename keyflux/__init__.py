"""keyflux: keyed change tracking over tables and streams whose record schemas evolve.

The library computes per-key consecutive differences and latest-record snapshots in
batch, incrementally and with Structured Streaming; keeps streaming state readable
across restarts and schema changes; and brings tables or fingerprint-tagged binary
columns written under many schema versions to one current schema.

Layout:

- ``sources``    declared table schemas, readers, file-stream staging, demo generator
- ``functions``  Column-expression building blocks (text parsing, storage conversion,
                 frames and fingerprints, Avro binary encoding)
- ``operators``  DataFrame operators (keyed differences, evolution, blob jobs, state)
- ``streaming``  stateful Structured Streaming jobs
- ``plans``      named jobs that read a folder of tables and return a DataFrame
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
