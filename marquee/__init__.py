"""marquee: PySpark jobs that profile, clean, store and report on film and TV catalog feeds.

Layers:

* ``marquee.functions``  column expressions (text stripping, date and duration parsing, exact rounding)
* ``marquee.operators``  generic DataFrame -> DataFrame operators (dedupe, explode, top-k, shares, profiles)
* ``marquee.sources``    readers and writers (raw feeds, workbook folders, stored tables, CSV, datasets)
* ``marquee.plans``      the catalog layer: cleaning, summaries, business queries, report bundles, loads
* ``marquee.streaming``  incremental and streaming maintenance of the cleaned catalog
"""

__version__ = "0.1.0"
