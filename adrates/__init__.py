"""adrates: view-rate analytics over raw ad-server logs, as Spark DataFrame jobs.

Modules:

* :mod:`adrates.functions` - column expressions (log parsing, agent labels, rates, gamma series);
* :mod:`adrates.operators` - DataFrame-to-DataFrame steps (parse, clean, join, count, quarantine, ...);
* :mod:`adrates.sources` - table readers and writers;
* :mod:`adrates.plans` - one function per query, taking ``(spark, data_dir)``;
* :mod:`adrates.streaming` - Structured Streaming versions of the landing and report jobs.
"""
