"""What becomes of every sales line on its way to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assortment.functions import month_text, utc_date, week_monday
from assortment.operators.currency import EURO, rates_on
from assortment.operators.dimensions import currencies, scoped_countries
from assortment.operators.model_ranges import FEWEST_RANGES, RANGE, ModelRanges
from assortment.operators.sales import DIGITAL_IN_STORE, OFFLINE
from assortment.scope import Scope


def _lines(till_lines: DataFrame, delivery_lines: DataFrame, store_units: DataFrame) -> DataFrame:
    """Both sales tables in one form: is the line of a channel that counts, sold online, and of a known unit?"""
    common = ("the_date_transaction", "cnt_idr_country", "cur_idr_currency", "sku_idr_sku", "f_to_tax_in")
    till = till_lines.select(
        F.lit("till_lines").alias("source"), F.col("tdt_num_line").alias("_line"), *common,
        F.col("the_to_type").eqNullSafe(OFFLINE).alias("_channel"), F.lit(False).alias("_online"), F.lit(True).alias("_unit"),
    )
    units = store_units.select(F.col("but_idr_business_unit").alias("but_idr_business_unit_economical"), F.lit(True).alias("_known"))
    label = F.col("rdt_reallocated_digital_type")
    delivered = delivery_lines.join(units, "but_idr_business_unit_economical", "left").select(
        F.lit("delivery_lines").alias("source"), F.col("dlv_num_line").alias("_line"), *common,
        label.isNotNull().alias("_channel"), (~label.eqNullSafe(DIGITAL_IN_STORE)).alias("_online"), F.col("_known").isNotNull().alias("_unit"),
    )
    return till.unionByName(delivered)


def dashboard_sales_reconciliation(
    till_lines: DataFrame,
    delivery_lines: DataFrame,
    sku: DataFrame,
    countries: DataFrame,
    fx_rates: DataFrame,
    store_units: DataFrame,
    lifestage: DataFrame,
    scope: Scope,
    ranges: ModelRanges = ModelRanges(),
    parts: int = FEWEST_RANGES,
) -> DataFrame:
    """Lines and local turnover per sales table, month, currency and outcome: ``shown`` in the
    dashboard, or the first reason why not. Each table's lines add up to its rows.

    Lines collapse to one row per week, SKU, country and currency before anything is looked
    up, so that a SKU on very many lines is a small input of the joins. They do so in ``parts``
    and later in ``ranges`` of models, whose numbers grow with the lines, so that tasks don't.
    """
    day = utc_date("the_date_transaction")
    rows = _lines(till_lines, delivery_lines, store_units).withColumn("_week", week_monday(day)).repartition(parts, "sku_idr_sku", "_week", "cnt_idr_country")
    once = rows.groupBy(*rows.columns).agg((F.count("*") - 1).alias("_extra"))
    keys = ("source", "cnt_idr_country", "cur_idr_currency", "sku_idr_sku", "_channel", "_online", "_unit")
    grouped = once.groupBy(
        *keys, month_text(day).alias("month"), "_week", day.between(F.lit(scope.start), F.lit(scope.as_of)).alias("_dated")
    ).agg(
        F.count("*").alias("lines"),
        F.sum("f_to_tax_in").alias("turnover"),
        F.sum("_extra").alias("extra"),
        F.sum(F.col("f_to_tax_in") * F.col("_extra").cast("decimal(10,0)")).alias("extra_turnover"),
    )
    with_models = (
        grouped.repartition(parts, "sku_idr_sku")
        .join(sku.select("sku_idr_sku", "mdl_num_model_r3", F.lit(True).alias("_sku")), "sku_idr_sku", "left")
        .join(scoped_countries(countries, scope).select("cnt_idr_country", "cnt_country_code"), "cnt_idr_country", "left")
        .join(currencies(countries), "cur_idr_currency", "left")
        .join(rates_on(fx_rates, scope.as_of).select("_rate_currency"), F.col("cur_code_currency") == F.col("_rate_currency"), "left")
    )
    active = ranges.place(lifestage.select("mdl_num_model_r3", F.lit(True).alias("_active")))
    looked_up = ranges.place(with_models).join(active, [RANGE, "mdl_num_model_r3"], "left")
    outcome = (
        F.when(~F.col("_channel"), "channel")
        .when(~F.col("_dated"), "date")
        .when(F.col("cnt_country_code").isNull(), "country")
        .when(F.col("cur_code_currency").isNull(), "currency")
        .when(F.col("_sku").isNull(), "sku")
        .when(~F.col("_unit"), "unit")
        .when((F.col("cur_code_currency") != EURO) & F.col("_rate_currency").isNull(), "rate")
        .when(F.col("_active").isNull(), "lifestage")
        .otherwise("shown")
    )
    sums = ("lines", "turnover", "extra", "extra_turnover")
    place = (RANGE, "mdl_num_model_r3", "cnt_country_code", "_week")
    weekly = looked_up.withColumn("outcome", outcome).groupBy(*place, "source", "month", "cur_idr_currency", "_online", "outcome").agg(*[F.sum(c).alias(c) for c in sums])
    # The dashboard starts from physical sales: online ones show beside them. Window over one
    # model, country and week: some rows for each currency and outcome.
    in_stores = F.max(~F.col("_online") & F.col("outcome").isin("shown", "lifestage")).over(Window.partitionBy(*place))
    alone = F.col("_online") & (F.col("outcome") == "shown") & ~F.col("_in_stores")
    final = weekly.withColumn("_in_stores", in_stores).withColumn("outcome", F.when(alone, "online only").otherwise(F.col("outcome")))
    both = F.array(
        F.struct("outcome", "lines", "turnover"),
        F.struct(F.lit("repeat").alias("outcome"), F.col("extra").alias("lines"), F.col("extra_turnover").alias("turnover")),
    )
    return (
        final.select("source", "month", "cur_idr_currency", F.explode(both).alias("_o"))
        .where(F.col("_o.lines") > 0)
        .groupBy("source", "month", "cur_idr_currency", F.col("_o.outcome").alias("outcome"))
        .agg(F.sum("_o.lines").alias("lines"), F.sum("_o.turnover").cast("decimal(38,2)").alias("turnover_local"))
    )
