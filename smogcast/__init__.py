"""smogcast: Spark jobs for hourly air-quality, weather and electricity-load data.

The package is organised as

* ``functions``  - column-expression builders (bands, index formulas, calendar parts);
* ``sources``    - fixed-schema table readers, payload decoding, file and feed sources;
* ``operators``  - reusable DataFrame -> DataFrame steps (dedup, cleaning, splits, metrics, ...);
* ``plans``      - the end-to-end jobs, each a function of ``(spark, data_dir)``;
* ``streaming``  - Structured Streaming versions of the ingest and live-forecast jobs.
"""

__version__ = "0.1.0"
