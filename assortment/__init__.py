"""Retail product-performance analytics on Spark.

The package turns raw retail lake extracts (till and delivery lines, store
listings, exchange rates, reviews, ERP life stages, CO2 assessments and two web
analytics feeds) into one weekly table per product model, country and week,
keeps that table current with incremental loads, checks its quality, and
scores products from 0 to 10.

Layout:

* ``functions``  - column expressions shared by every job (ISO weeks, UTC dates,
  strict number parsing, half-up rounding).
* ``sources``    - reading the lake tables with their expected schemas, and
  publishing results as tables.
* ``operators``  - ``DataFrame -> DataFrame`` transforms: dimensions, sales,
  store coverage, web funnel, marts, checks, KPIs and reports.
* ``plans``      - the loads that materialise history/current tables, the
  weekly and full refresh, and one ``(spark, root)`` job per published result.
* ``streaming``  - Structured Streaming versions of the feeds that land
  continuously.
"""

from assortment.scope import Scope

__all__ = ["Scope"]
