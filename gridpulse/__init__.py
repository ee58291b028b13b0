"""gridpulse: mobile-network activity analytics on Spark.

The library turns the raw per-cell activity feed (SMS, calls and internet per
ten-minute interval and calling code) into bronze, silver and gold tables and
reports: cleaned and imputed activity, a named and located tourist dimension,
usage per tourist, tourists per country, adoption shares, distributions,
time profiles, data-quality audits, incremental and streaming loads, and a
word-count health check.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark SQL expressions, so Catalyst plans and distributes
the work.
"""

__version__ = "0.1.0"
