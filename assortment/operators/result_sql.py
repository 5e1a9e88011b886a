"""DuckDB statements of what the queries return, used to test them.

Each constant is one ``SELECT`` over the source tables registered as views
under their own names (``till_lines``, ``countries``, ...). They restate the
rules of the queries independently of the Spark code, with exact integer
arithmetic where DuckDB would otherwise fall back to doubles (decimal
division and averages), so results can be compared value for value.
"""

from __future__ import annotations

AS_OF = "DATE '2024-06-30'"
START = "DATE '2022-01-01'"
CUTOFF_WEEK = "'202422'"
SCOPE_CODES = "('DE','SE','ES','CZ','IT','FR','HU','BE','PL','PT','RO','NL','CH','GB')"


def _utc_date(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def _week(d: str) -> str:
    return f"strftime({d}, '%G%V')"


def _half_up_div(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (NULL when den is 0)."""
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // nullif(2 * abs({den}), 0)))"


def _euro(amount: str, scale: int = 2) -> str:
    """Exact ``amount * rate / base`` rounded half-up to 6 decimals (EUR unchanged)."""
    n = f"(CAST(round({amount} * {10 ** scale}) AS HUGEINT) * CAST(round(r.rate * 1000000) AS HUGEINT))"
    d = "CAST(round(r.base * 1000000) AS HUGEINT)"
    micro = _half_up_div(f"({n} * {10 ** (6 - scale)})", d)
    return (
        f"CASE WHEN cur_code_currency = 'EUR' THEN CAST({amount} AS DECIMAL(38,6)) "
        f"ELSE CAST({micro} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) END"
    )


def _mean_2dp(col: str) -> str:
    """Mean of a 2-decimal column rounded half-up to 2 decimals, exactly."""
    cents = _half_up_div(f"CAST(sum({col}) * 100 AS HUGEINT)", f"CAST(count({col}) AS HUGEINT)")
    return f"CAST({cents} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2))"


RATES_ON_AS_OF = f"""
rates AS (
    SELECT DISTINCT from_currency AS rate_currency, rate, base, CAST(rate / nullif(base, 0) AS DOUBLE) AS exchange_rate
    FROM fx_rates
    WHERE rate_type = 'CLO' AND to_currency = 'EUR' AND start_date <= {AS_OF} AND end_date >= {AS_OF}
),
cur AS (SELECT DISTINCT cur_idr_currency, cur_code_currency FROM countries),
ctry AS (SELECT cnt_idr_country, cnt_country_code FROM countries WHERE cnt_country_code IN {SCOPE_CODES})
"""

EURO_RATES = """
WITH cur AS (SELECT DISTINCT cur_idr_currency, cur_code_currency FROM countries)
SELECT CAST(f.rate / nullif(f.base, 0) AS DOUBLE) AS exchange_rate, f.from_currency, f.start_date, f.end_date,
       c.cur_idr_currency AS id_currency
FROM fx_rates f LEFT JOIN cur c ON c.cur_code_currency = f.from_currency
WHERE f.rate_type = 'CLO' AND f.to_currency = 'EUR'
"""

SKU_LABEL_FALLBACK = """
SELECT mdl_num_model_r3,
       min(brd_type_brand_libelle) AS brd_type_brand_libelle,
       min(brd_label_brand) AS brd_label_brand,
       min(mdl_label) AS mdl_label,
       min(product_nature_label) AS product_nature_label
FROM sku_master
WHERE mdl_label IS NOT NULL AND product_nature_label IS NOT NULL AND product_nature_label <> 'UNDEFINED'
GROUP BY mdl_num_model_r3
"""

PRODUCT_HIERARCHY = f"""
WITH fb AS ({SKU_LABEL_FALLBACK})
SELECT DISTINCT s.dsm_code, s.mdl_num_model_r3, s.brd_type_brand_libelle,
       coalesce(s.brd_label_brand, fb.brd_label_brand) AS brd_label_brand,
       coalesce(s.mdl_label, fb.mdl_label) AS mdl_label,
       CAST(s.unv_id AS VARCHAR) AS sector_purch_id, s.unv_label AS sector_purch_label,
       CAST(s.dpt_id AS VARCHAR) AS departement_purch_id, s.dpt_label AS departement_purch_label,
       CAST(s.sdp_id AS VARCHAR) AS subdepart_purch_id, s.sdp_label AS subdepart_purch_label,
       CAST(s.fam_id AS VARCHAR) AS merchandise_category_id, s.fam_label AS merchandise_category_label,
       CAST(s.pnt_num_product_nature AS VARCHAR) AS merch_cat_prod2_id,
       CASE WHEN s.product_nature_label = 'UNDEFINED' THEN fb.product_nature_label ELSE s.product_nature_label END
           AS merch_cat_prod2_label
FROM sku_master s JOIN fb USING (mdl_num_model_r3)
WHERE s.org_fa = 1 AND s.product_nature_label IS NOT NULL
  AND coalesce(s.unv_label, '') <> '' AND coalesce(s.dpt_label, '') <> ''
  AND coalesce(s.sdp_label, '') <> '' AND coalesce(s.fam_label, '') <> ''
"""

CO2_WEEKLY_IMPACT = """
WITH fr AS (
    SELECT *, max(yearmonth) OVER (PARTITION BY yearweek, mdl_num_model_r3) AS latest
    FROM product_impact WHERE cnt_country_code_3a = 'FRA'
)
SELECT DISTINCT yearweek AS week_id,
       CASE WHEN regexp_full_match(mdl_num_model_r3, '[+-]?[0-9]+') THEN TRY_CAST(mdl_num_model_r3 AS BIGINT) END
           AS mdl_num_model_r3,
       CAST(is_eco AS INTEGER) AS is_eco,
       CASE WHEN product_impact IS NOT NULL AND product_impact <> 0 THEN 0 ELSE 1 END AS co2_eval,
       CAST(CASE WHEN product_impact IS NOT NULL AND product_impact <> 0 THEN product_impact ELSE avg_fam_impact END
            AS DECIMAL(30,4)) AS impact_co2
FROM fr WHERE yearmonth = latest
"""

REVIEW_SUMMARY = f"""
WITH kept AS (
    SELECT CASE WHEN regexp_full_match(trim(product_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_code) AS BIGINT) END
               AS r3_code,
           country_reference AS country, id, note
    FROM reviews
    WHERE country_reference IN {SCOPE_CODES} AND product_reference_id IS NOT NULL AND product_code IS NOT NULL
      AND published_at IS NOT NULL AND unpublished_at IS NULL
      AND {_utc_date('published_at')} BETWEEN DATE '2023-06-30' AND {AS_OF}
)
SELECT r3_code, country, count(id) AS nb_view,
       CAST({_half_up_div('CAST(sum(note) * 1000 AS HUGEINT)', 'CAST(count(note) AS HUGEINT)')} AS DOUBLE) / 1000
           AS av_rate
FROM kept WHERE r3_code IS NOT NULL
GROUP BY r3_code, country
"""

LIFESTAGE_INTERVALS = f"""
WITH rows AS (
    SELECT DISTINCT c.sales_org_text, m.date_begin,
           CASE WHEN m.date_end = DATE '2999-12-31' THEN DATE '2030-12-31' ELSE m.date_end END AS date_end,
           CASE WHEN regexp_full_match(ltrim(m.material_id, '0'), '[0-9]+') THEN TRY_CAST(ltrim(m.material_id, '0') AS BIGINT) END
               AS model_r3
    FROM material_status m
    JOIN (SELECT DISTINCT sales_org, sales_org_text FROM countries WHERE cnt_country_code IN {SCOPE_CODES}) c
      USING (sales_org)
    WHERE m.lifestage = '1' AND m.distrib_channel = '02' AND m.sap_source = 'PRT' AND m.material_id IS NOT NULL
)
SELECT sales_org_text, date_begin, date_end, {_week('date_begin')} AS week_start, {_week('date_end')} AS week_end,
       model_r3, '1' AS lifestage
FROM rows
"""

LIFESTAGE_WEEKS_LOAD = f"""
WITH i AS ({LIFESTAGE_INTERVALS}),
span AS (
    SELECT model_r3 AS mdl_num_model_r3, min(date_begin) AS first_day, max(date_end) AS last_day
    FROM i WHERE week_end >= '202100' GROUP BY model_r3
)
SELECT mdl_num_model_r3, {_week('first_day')} AS week_start, {_week('last_day')} AS week_end,
       CAST(date_trunc('week', first_day) AS DATE) AS day_week_start,
       CAST(date_trunc('week', last_day) AS DATE) AS day_week_end
FROM span
"""

AVAILABILITY_PERIODS = f"""
SELECT site_id, article_id, {_utc_date('p.availability_starts')} AS availability_starts,
       {_utc_date('p.availability_ends')} AS availability_ends
FROM (SELECT site_id, article_id, unnest(availability_period) AS p FROM store_listings)
"""

CURRENCY_CONVERSION_LINES = f"""
WITH {RATES_ON_AS_OF},
lines AS (
    SELECT DISTINCT tdt_num_line, cur_idr_currency, f_pri_regular_sales_unit, f_to_tax_in, f_margin_estimate
    FROM till_lines
)
SELECT l.tdt_num_line, cur.cur_code_currency,
       CASE WHEN cur.cur_code_currency = 'EUR' THEN NULL ELSE r.exchange_rate END AS exchange_rate,
       {_euro('l.f_pri_regular_sales_unit')} AS unit_price_eur,
       {_euro('l.f_to_tax_in')} AS turnover_eur,
       {_euro('l.f_margin_estimate')} AS margin_eur
FROM lines l JOIN cur USING (cur_idr_currency)
LEFT JOIN rates r ON r.rate_currency = cur.cur_code_currency
WHERE cur.cur_code_currency = 'EUR' OR r.rate_currency IS NOT NULL
"""


def _scoped_lines(table: str, price: str, margin: str, line_id: str, where: str) -> str:
    return f"""
    SELECT DISTINCT t.{line_id}, t.sku_idr_sku, ctry.cnt_country_code, cur.cur_idr_currency, cur.cur_code_currency,
           {_utc_date('t.the_date_transaction')} AS sale_date, t.{price} AS price, t.f_to_tax_in AS turnover,
           t.{margin} AS margin, t.f_qty_item AS qty
    FROM {table} t
    JOIN ctry ON ctry.cnt_idr_country = t.cnt_idr_country
    JOIN cur ON cur.cur_idr_currency = t.cur_idr_currency
    WHERE {where} AND {_utc_date('t.the_date_transaction')} BETWEEN {START} AND {AS_OF}
    """


TILL_LINES_IN_SCOPE = _scoped_lines(
    "till_lines", "f_pri_regular_sales_unit", "f_margin_estimate", "tdt_num_line", "t.the_to_type = 'offline'"
)
INSTORE_LINES_IN_SCOPE = _scoped_lines(
    "delivery_lines", "f_tdt_pri_regular_sales_unit", "f_margin_real", "dlv_num_line",
    "t.rdt_reallocated_digital_type = 'DigitalInStore' AND t.but_idr_business_unit_economical IN "
    "(SELECT but_idr_business_unit FROM store_units)",
)
ONLINE_LINES_IN_SCOPE = _scoped_lines(
    "delivery_lines", "f_tdt_pri_regular_sales_unit", "f_margin_real", "dlv_num_line",
    "t.rdt_reallocated_digital_type IS NOT NULL AND t.rdt_reallocated_digital_type <> 'DigitalInStore' AND "
    "t.but_idr_business_unit_economical IN (SELECT but_idr_business_unit FROM store_units)",
)


def _channel_weekly(lines: str) -> str:
    return f"""
    SELECT {_week('l.sale_date')} AS week_id, CAST(date_trunc('week', l.sale_date) AS DATE) AS monday, l.cnt_country_code, l.cur_idr_currency, l.cur_code_currency,
           s.dsm_code, s.mdl_num_model_r3, {_mean_2dp('l.price')} AS price, sum(l.turnover) AS turnover,
           sum(l.margin) AS margin, CAST(sum(l.qty) AS BIGINT) AS qty
    FROM ({lines}) l JOIN sku_master s USING (sku_idr_sku)
    GROUP BY ALL
    """


def _channel_output(lines: str, margin_name: str) -> str:
    return f"""
    WITH {RATES_ON_AS_OF}, w AS ({_channel_weekly(lines)})
    SELECT w.week_id, w.cnt_country_code, w.cur_idr_currency, w.cur_code_currency, w.dsm_code, w.mdl_num_model_r3,
           CASE WHEN w.cur_code_currency = 'EUR' THEN NULL ELSE r.exchange_rate END AS exchange_rate,
           {_euro('w.price')} AS unit_price, {_euro('w.turnover')} AS turnover, {_euro('w.margin')} AS {margin_name},
           w.qty
    FROM w LEFT JOIN rates r ON r.rate_currency = w.cur_code_currency
    WHERE w.cur_code_currency = 'EUR' OR r.rate_currency IS NOT NULL
    """


TILL_SALES_WEEKLY = _channel_output(TILL_LINES_IN_SCOPE, "margin_estimate")
INSTORE_DIGITAL_SALES_WEEKLY = _channel_output(INSTORE_LINES_IN_SCOPE, "margin_real")

OFFLINE_SALES_CTE = f"""
{RATES_ON_AS_OF},
ch AS ({_channel_weekly(TILL_LINES_IN_SCOPE)} UNION ALL {_channel_weekly(INSTORE_LINES_IN_SCOPE)}),
agg AS (
    SELECT week_id, monday, cnt_country_code, cur_idr_currency, cur_code_currency, dsm_code, mdl_num_model_r3,
           CAST({_half_up_div('CAST(sum(price) * 1000 AS HUGEINT)', 'CAST(count(price) AS HUGEINT)')} AS DECIMAL(38,0))
               * CAST(0.001 AS DECIMAL(38,3)) AS price,
           sum(turnover) AS turnover, sum(margin) AS margin, CAST(sum(qty) AS BIGINT) AS qty
    FROM ch GROUP BY ALL
),
offline AS (
    SELECT a.week_id, a.monday AS day_week_start, a.cnt_country_code,
           a.cur_idr_currency, a.cur_code_currency, a.dsm_code, a.mdl_num_model_r3,
           CAST({_euro('a.price', 3)} AS DOUBLE) AS r3_unit_price,
           {_euro('a.turnover')} AS ca_offline, a.qty AS qty_item_offline,
           {_euro('a.margin')} AS margin_estimate_offline,
           CASE WHEN a.cur_code_currency = 'EUR' THEN NULL ELSE r.exchange_rate END AS exchange_rate
    FROM agg a LEFT JOIN rates r ON r.rate_currency = a.cur_code_currency
    WHERE a.cur_code_currency = 'EUR' OR r.rate_currency IS NOT NULL
)
"""

OFFLINE_SALES_WEEKLY_LOAD = f"WITH {OFFLINE_SALES_CTE} SELECT * FROM offline"

ONLINE_SALES_CTE = f"""
{RATES_ON_AS_OF},
w AS (
    SELECT {_week('l.sale_date')} AS week_id, s.mdl_num_model_r3, l.cnt_country_code, l.cur_code_currency,
           CAST(sum(l.qty) AS BIGINT) AS qty, sum(l.margin) AS margin, sum(l.turnover) AS turnover
    FROM ({ONLINE_LINES_IN_SCOPE}) l JOIN sku_master s USING (sku_idr_sku)
    GROUP BY ALL
),
online AS (
    SELECT w.week_id, w.mdl_num_model_r3, w.cnt_country_code, w.cur_code_currency,
           CASE WHEN w.cur_code_currency = 'EUR' THEN NULL ELSE r.exchange_rate END AS exchange_rate,
           w.qty AS qty_item_digital, {_euro('w.margin')} AS margin_online_euro, {_euro('w.turnover')} AS ca_digital
    FROM w LEFT JOIN rates r ON r.rate_currency = w.cur_code_currency
    WHERE w.cur_code_currency = 'EUR' OR r.rate_currency IS NOT NULL
)
"""

ONLINE_SALES_WEEKLY_LOAD = f"WITH {ONLINE_SALES_CTE} SELECT * FROM online"

LISTING_DAYS_CTE = f"""
stores AS (
    SELECT but_num_business_unit AS site_id, but_idr_business_unit, cnt_country_code FROM store_units
    WHERE but_num_typ_but = 7 AND but_closed = 0 AND cnt_country_code IN {SCOPE_CODES}
),
periods AS (
    SELECT site_id, ltrim(article_id, '0') AS article,
           greatest({_utc_date('p.availability_starts')}, {START}) AS d_from,
           least({_utc_date('p.availability_ends')}, {AS_OF}) AS d_to
    FROM (SELECT site_id, article_id, unnest(availability_period) AS p FROM store_listings)
    WHERE p.availability_starts IS NOT NULL AND p.availability_ends IS NOT NULL
),
listing_weeks AS (
    SELECT DISTINCT st.but_idr_business_unit, st.site_id, st.cnt_country_code, s.mdl_num_model_r3,
           CAST(unnest(generate_series(CAST(date_trunc('week', p.d_from) AS DATE),
                                       CAST(date_trunc('week', p.d_to) AS DATE), INTERVAL 7 DAY)) AS DATE) AS monday
    FROM periods p
    JOIN stores st USING (site_id)
    JOIN sku_master s ON CAST(s.sku_num_sku_r3 AS VARCHAR) = p.article
    WHERE p.d_from <= p.d_to
)
"""

STORE_COVERAGE_WEEKLY_LOAD = f"""
WITH {LISTING_DAYS_CTE}
SELECT {_week('monday')} AS week_id, mdl_num_model_r3, cnt_country_code, count(*) AS count_stores
FROM listing_weeks GROUP BY ALL
"""

GA_SESSIONS_FLAT = f"""
    SELECT h.p.productSKU AS productSKU, visitUniqueId, ddate, country, h.transactionID, h.action_label
    FROM (
        SELECT CAST(s.visitId AS VARCHAR) || '-' || s.fullVisitorId AS visitUniqueId,
               TRY_CAST(try_strptime(s.date, '%Y%m%d') AS DATE) AS ddate, s.partition_0 AS country,
               hit.transaction.transactionId AS transactionID,
               CASE WHEN hit.eCommerceAction.action_type = '2' THEN 'product_view' ELSE 'product_purchase' END
                   AS action_label,
               unnest(hit.product) AS p
        FROM (SELECT *, unnest(hits) AS hit FROM web_sessions
              WHERE partition_0 IN {SCOPE_CODES} AND year >= 2022) s
        WHERE hit.eCommerceAction.action_type = '2'
           OR (hit.eCommerceAction.action_type = '6' AND hit.transaction.transactionId IS NOT NULL)
    ) h
"""

GA_SESSIONS_INGEST = GA_SESSIONS_FLAT.replace("h.p.productSKU", "h.p.productSKU").strip()

WEB_EVENTS_FLAT = """
    SELECT product_id AS productSKU, visit_id || '-' || visitor_id AS visitUniqueId,
           try_cast(try_strptime(CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' || CAST(day AS VARCHAR),
                                 '%Y-%m-%d') AS DATE) AS ddate,
           partition_0 AS country, transaction_ID AS transactionID,
           CASE WHEN event_name = 'product.page_display' THEN 'product_view' ELSE 'product_purchase' END AS action_label
    FROM web_events
    WHERE year >= 2022 AND event_name IN ('product.page_display', 'product.purchased')
"""

WEB_EVENTS_INGEST = WEB_EVENTS_FLAT.strip()

VISITS_CTE = f"""
feeds AS ({GA_SESSIONS_FLAT} UNION ALL {WEB_EVENTS_FLAT}),
flags AS (
    SELECT CASE WHEN regexp_full_match(productSKU, '[+-]?[0-9]+') THEN TRY_CAST(productSKU AS BIGINT) END AS productSKU,
           visitUniqueId, transactionID, country, ddate,
           max(CASE WHEN action_label = 'product_view' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN action_label = 'product_purchase' THEN 1 ELSE 0 END) AS p
    FROM feeds GROUP BY 1, 2, 3, 4, 5
),
visits AS (
    SELECT productSKU, visitUniqueId, transactionID, country,
           CASE WHEN ddate BETWEEN DATE '2022-01-03' AND {AS_OF} THEN ddate END AS day_id_day,
           CASE WHEN ddate BETWEEN DATE '2022-01-03' AND {AS_OF} THEN {_week('ddate')} END AS week_id,
           CAST(v AS INTEGER) AS has_product_view, CAST(p AS INTEGER) AS has_product_purchase
    FROM flags WHERE productSKU IS NOT NULL
),
funnel AS (
    SELECT productSKU, week_id, country,
           CAST(sum(greatest(has_product_view, has_product_purchase)) AS BIGINT) AS has_product_view,
           CAST(sum(has_product_purchase) AS BIGINT) AS has_product_purchase,
           CAST(sum(greatest(has_product_view, has_product_purchase) * has_product_purchase) AS BIGINT)
               AS unique_product_visits_trans
    FROM (SELECT DISTINCT productSKU, visitUniqueId, week_id, country, has_product_view, has_product_purchase
          FROM visits WHERE week_id IS NOT NULL)
    GROUP BY productSKU, week_id, country
)
"""

VISIT_CONSOLIDATION_INGEST = f"WITH {VISITS_CTE} SELECT * FROM visits"
WEB_FUNNEL_WEEKLY_LOAD = f"WITH {VISITS_CTE} SELECT * FROM funnel"

DIGITAL_PERFORMANCE_LOAD = f"""
WITH {ONLINE_SALES_CTE}, {VISITS_CTE},
g AS (
    SELECT o.mdl_num_model_r3 AS productSKU, o.week_id, o.cnt_country_code AS country,
           o.qty_item_digital AS product_qty_digital, o.margin_online_euro AS product_margin_digital,
           o.ca_digital AS product_revenue_digital,
           CAST(sum(f.has_product_view) AS BIGINT) AS has_product_view,
           CAST(sum(f.has_product_purchase) AS BIGINT) AS has_product_purchase
    FROM online o LEFT JOIN funnel f
      ON f.productSKU = o.mdl_num_model_r3 AND f.week_id = o.week_id AND f.country = o.cnt_country_code
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, has_product_view * has_product_purchase AS unique_product_visits_trans FROM g
"""

KPI_RATING = f"""
WITH rs AS ({REVIEW_SUMMARY})
SELECT r3_code, CAST(sum(nb_view) AS BIGINT) AS reviews, sum(av_rate * nb_view) / sum(nb_view) AS rating
FROM rs WHERE av_rate IS NOT NULL GROUP BY r3_code
"""

KPI_CONVERSION = f"""
WITH {VISITS_CTE}
SELECT productSKU, CAST(sum(has_product_view) AS BIGINT) AS views, CAST(sum(has_product_purchase) AS BIGINT) AS purchases,
       CAST(sum(has_product_purchase) AS DOUBLE) / nullif(sum(has_product_view), 0) AS conversion
FROM funnel GROUP BY productSKU
"""

CONVERSION_BY_COUNTRY_WEEK = f"""
WITH {VISITS_CTE}
SELECT country, week_id, CAST(sum(has_product_view) AS BIGINT) AS views,
       CAST(sum(has_product_purchase) AS BIGINT) AS purchases, count(DISTINCT productSKU) AS products,
       CAST(sum(has_product_purchase) AS DOUBLE) / nullif(sum(has_product_view), 0) AS conversion
FROM funnel GROUP BY country, week_id
"""

COUNTED_KEYS_CTE = f"""
{OFFLINE_SALES_CTE},
{LISTING_DAYS_CTE},
stores_weekly AS (
    SELECT {_week('monday')} AS week_id, mdl_num_model_r3, cnt_country_code, count(*) AS count_stores
    FROM listing_weeks GROUP BY ALL
),
life AS ({LIFESTAGE_WEEKS_LOAD}),
keys AS (
    SELECT o.mdl_num_model_r3, o.cnt_country_code, o.week_id, sum(o.qty_item_offline) AS q, sum(o.ca_offline) AS t
    FROM offline o GROUP BY 1, 2, 3
),
counted AS (
    SELECT k.*, s.count_stores FROM keys k
    JOIN life l ON l.mdl_num_model_r3 = k.mdl_num_model_r3 AND k.week_id BETWEEN l.week_start AND l.week_end
    JOIN stores_weekly s ON s.mdl_num_model_r3 = k.mdl_num_model_r3 AND s.cnt_country_code = k.cnt_country_code
                        AND s.week_id = k.week_id
)
"""

KPI_EXIT_RATE = f"""
WITH {COUNTED_KEYS_CTE}
SELECT mdl_num_model_r3, CAST(sum(q) AS BIGINT) AS units, CAST(sum(count_stores) AS BIGINT) AS store_weeks,
       CAST(sum(q) AS DOUBLE) / nullif(sum(count_stores), 0) AS exit_rate
FROM counted GROUP BY mdl_num_model_r3
"""

KPI_TURNOVER_PER_STORE = f"""
WITH {COUNTED_KEYS_CTE}
SELECT mdl_num_model_r3, CAST(sum(t) AS DECIMAL(38,6)) AS turnover_eur, CAST(sum(count_stores) AS BIGINT) AS store_weeks,
       CAST(sum(t) AS DOUBLE) / nullif(sum(count_stores), 0) AS turnover_per_store
FROM counted GROUP BY mdl_num_model_r3
"""

COUNTRY_EXIT_RATE_SCORES = f"""
WITH {COUNTED_KEYS_CTE},
r AS (
    SELECT mdl_num_model_r3, cnt_country_code, CAST(sum(q) AS BIGINT) AS units,
           CAST(sum(count_stores) AS BIGINT) AS store_weeks,
           CAST(sum(q) AS DOUBLE) / nullif(sum(count_stores), 0) AS exit_rate
    FROM counted GROUP BY 1, 2
)
SELECT *, CASE WHEN exit_rate IS NOT NULL THEN 10.0 * percent_rank() OVER (
          PARTITION BY cnt_country_code, exit_rate IS NULL ORDER BY round(exit_rate, 6)) END AS score
FROM r
"""

CO2_LARGEST_CTE = f"""
co2 AS ({CO2_WEEKLY_IMPACT}),
impact AS (SELECT mdl_num_model_r3, week_id, max(impact_co2) AS impact FROM co2
           WHERE mdl_num_model_r3 IS NOT NULL GROUP BY 1, 2)
"""

KPI_SUSTAINABILITY = f"""
WITH {OFFLINE_SALES_CTE}, {ONLINE_SALES_CTE.replace(RATES_ON_AS_OF + ',', '')}, {CO2_LARGEST_CTE},
off AS (SELECT mdl_num_model_r3, cnt_country_code, week_id, sum(margin_estimate_offline) AS m_off,
               sum(qty_item_offline) AS q_off FROM offline GROUP BY 1, 2, 3),
onl AS (SELECT mdl_num_model_r3, cnt_country_code, week_id, sum(margin_online_euro) AS m_on,
               sum(qty_item_digital) AS q_on FROM online GROUP BY 1, 2, 3),
rows AS (
    SELECT off.mdl_num_model_r3, coalesce(m_off, 0) + coalesce(m_on, 0) AS margin,
           i.impact * (coalesce(q_off, 0) + coalesce(q_on, 0)) AS co2
    FROM off LEFT JOIN onl USING (mdl_num_model_r3, cnt_country_code, week_id)
    JOIN impact i ON i.mdl_num_model_r3 = off.mdl_num_model_r3 AND i.week_id = off.week_id
)
SELECT mdl_num_model_r3, CAST(sum(margin) AS DECIMAL(38,6)) AS margin_eur, CAST(sum(co2) AS DECIMAL(38,4)) AS co2_kg,
       CAST(sum(margin) AS DOUBLE) / nullif(CAST(sum(co2) AS DOUBLE), 0) AS sustainability
FROM rows GROUP BY mdl_num_model_r3
"""

def _score(col: str, name: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN 10.0 * percent_rank() OVER "
            f"(PARTITION BY {col} IS NULL ORDER BY round({col}, 6)) END AS {name}")


MODEL_KPIS_CTE = f"""
e AS ({KPI_EXIT_RATE}), t AS ({KPI_TURNOVER_PER_STORE}), r AS ({KPI_RATING}),
     s AS ({KPI_SUSTAINABILITY}), c AS ({KPI_CONVERSION}),
models AS (
    SELECT mdl_num_model_r3 FROM e UNION SELECT mdl_num_model_r3 FROM t UNION SELECT r3_code FROM r
    UNION SELECT mdl_num_model_r3 FROM s UNION SELECT productSKU FROM c
),
k AS (
    SELECT m.mdl_num_model_r3, e.exit_rate, t.turnover_per_store, r.rating, s.sustainability, c.conversion
    FROM models m
    LEFT JOIN e USING (mdl_num_model_r3) LEFT JOIN t USING (mdl_num_model_r3)
    LEFT JOIN r ON r.r3_code = m.mdl_num_model_r3 LEFT JOIN s USING (mdl_num_model_r3)
    LEFT JOIN c ON c.productSKU = m.mdl_num_model_r3
)
"""

MODEL_KPIS = f"WITH {MODEL_KPIS_CTE} SELECT * FROM k"

KPI_PERCENTILE_SCORES = f"""
WITH {MODEL_KPIS_CTE}
SELECT mdl_num_model_r3, {_score('exit_rate', 'score_exit_rate')}, {_score('turnover_per_store', 'score_turnover')},
       {_score('rating', 'score_rating')}, {_score('sustainability', 'score_sustainability')},
       {_score('conversion', 'score_conversion')}
FROM k
"""

PRODUCT_GLOBAL_SCORE = f"""
WITH p AS ({KPI_PERCENTILE_SCORES}),
parts AS (
    SELECT mdl_num_model_r3,
           CASE WHEN score_exit_rate IS NULL AND score_turnover IS NULL THEN NULL
                ELSE (coalesce(score_exit_rate, 0) + coalesce(score_turnover, 0))
                     / ((score_exit_rate IS NOT NULL)::INT + (score_turnover IS NOT NULL)::INT) END AS economic,
           score_rating AS client, score_sustainability AS sustainability, score_conversion AS digital
    FROM p
)
SELECT *, (coalesce(0.3 * economic, 0) + coalesce(0.3 * client, 0) + coalesce(0.3 * sustainability, 0)
           + coalesce(0.1 * digital, 0))
          / nullif((economic IS NOT NULL)::INT * 0.3 + (client IS NOT NULL)::INT * 0.3
                   + (sustainability IS NOT NULL)::INT * 0.3 + (digital IS NOT NULL)::INT * 0.1, 0) AS global_score
FROM parts
"""

SKU_MODEL_KEY_CHECK = """
SELECT sku_idr_sku, mdl_num_model_r3,
       CASE WHEN mdl_num_model_r3 IS NULL THEN 'null' WHEN mdl_num_model_r3 < 0 THEN 'not_digits' ELSE 'too_long' END
           AS rule
FROM sku_master
WHERE mdl_num_model_r3 IS NULL OR mdl_num_model_r3 < 0 OR length(CAST(mdl_num_model_r3 AS VARCHAR)) > 10
"""

REVIEW_NOTE_RANGE_CHECK = "SELECT id, note FROM reviews WHERE note < 0 OR note > 5"

COUNTRY_CODE_LENGTH_CHECK = """
SELECT 'store_units' AS table_name, cnt_country_code AS value, count(*) AS rows FROM store_units
WHERE length(cnt_country_code) <> 2 GROUP BY 2
UNION ALL SELECT 'reviews', country_reference, count(*) FROM reviews WHERE length(country_reference) <> 2 GROUP BY 2
UNION ALL SELECT 'web_sessions', partition_0, count(*) FROM web_sessions WHERE length(partition_0) <> 2 GROUP BY 2
UNION ALL SELECT 'web_events', partition_0, count(*) FROM web_events WHERE length(partition_0) <> 2 GROUP BY 2
"""

IMPACT_FLAG_CHECK = """
SELECT CAST(is_eco AS INTEGER) AS is_eco, count(*) AS rows FROM product_impact
WHERE is_eco IS NOT NULL AND is_eco NOT IN (0, 1) GROUP BY 1
"""

ORPHAN_SKU_LINES = f"""
SELECT table_name, month, count(*) AS lines, count(DISTINCT sku_idr_sku) AS skus,
       CAST(sum(f_to_tax_in) AS DECIMAL(28,2)) AS turnover
FROM (
    SELECT 'till_lines' AS table_name, strftime({_utc_date('the_date_transaction')}, '%Y-%m') AS month, sku_idr_sku,
           f_to_tax_in FROM till_lines WHERE sku_idr_sku NOT IN (SELECT sku_idr_sku FROM sku_master)
    UNION ALL
    SELECT 'delivery_lines', strftime({_utc_date('the_date_transaction')}, '%Y-%m'), sku_idr_sku, f_to_tax_in
    FROM delivery_lines WHERE sku_idr_sku NOT IN (SELECT sku_idr_sku FROM sku_master)
)
GROUP BY 1, 2
"""

MODEL_CODE_COLLISIONS = """
WITH c AS (
    SELECT product_code, TRY_CAST(trim(product_code) AS BIGINT) AS r3_code FROM reviews
    WHERE product_code IS NOT NULL AND regexp_full_match(trim(product_code), '[0-9]+')
)
SELECT r3_code, count(DISTINCT product_code) AS variants, count(*) AS reviews
FROM c WHERE r3_code IS NOT NULL GROUP BY r3_code HAVING count(DISTINCT product_code) >= 2
"""


def _repeated(table: str, id_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, strftime({_utc_date('first_ts')}, '%Y-%m') AS month, count(*) AS repeated_ids,
           CAST(sum(n - 1) AS BIGINT) AS extra_rows, CAST(sum(CASE WHEN versions > 1 THEN 1 ELSE 0 END) AS BIGINT)
               AS conflicting_ids
    FROM (
        SELECT {id_col}, count(*) AS n, min(the_date_transaction) AS first_ts, count(DISTINCT t) AS versions
        FROM (SELECT *, t FROM {table} t) GROUP BY {id_col} HAVING count(*) > 1
    ) GROUP BY 1, 2
    """


REPEATED_LINES_REPORT = _repeated("till_lines", "tdt_num_line") + " UNION ALL " + _repeated("delivery_lines", "dlv_num_line")

REVIEW_MONTHLY_TREND = f"""
SELECT upper(trim(country_reference)) AS country, strftime({_utc_date('published_at')}, '%Y-%m') AS month,
       count(*) AS reviews, count(note) AS rated, avg(note) AS mean_note,
       CAST(sum(CASE WHEN note <= 2 THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(note), 0) AS low_share
FROM reviews WHERE published_at IS NOT NULL AND unpublished_at IS NULL
GROUP BY 1, 2
"""

RETURNS_RATE_BY_MODEL = """
WITH l AS (
    SELECT DISTINCT t.tdt_num_line, t.sku_idr_sku, t.the_to_type, t.f_qty_item, s.mdl_num_model_r3
    FROM till_lines t JOIN sku_master s USING (sku_idr_sku)
),
m AS (
    SELECT mdl_num_model_r3,
           CAST(coalesce(sum(CASE WHEN the_to_type = 'offline' AND f_qty_item > 0 THEN f_qty_item END), 0) AS BIGINT) AS sold,
           CAST(coalesce(sum(CASE WHEN the_to_type IN ('offline', 'return') AND f_qty_item < 0 THEN -f_qty_item END), 0)
                AS BIGINT) AS returned
    FROM l GROUP BY 1
)
SELECT *, CAST(returned AS DOUBLE) / nullif(sold, 0) AS return_rate FROM m WHERE sold > 0 OR returned > 0
"""

CHANNEL_MIX_WEEKLY = f"""
WITH rows AS (
    SELECT DISTINCT 'T' AS src, tdt_num_line AS line, cnt_idr_country, the_date_transaction, 'Till' AS channel, f_qty_item
    FROM till_lines WHERE the_to_type = 'offline'
    UNION
    SELECT DISTINCT 'D', dlv_num_line, cnt_idr_country, the_date_transaction,
           coalesce(rdt_reallocated_digital_type, 'Unknown'), f_qty_item
    FROM delivery_lines
),
w AS (
    SELECT {_week(_utc_date('r.the_date_transaction'))} AS week_id, c.cnt_country_code, r.channel,
           CAST(sum(r.f_qty_item) AS BIGINT) AS units, count(DISTINCT r.line) AS lines
    FROM rows r JOIN countries c USING (cnt_idr_country)
    WHERE {_utc_date('r.the_date_transaction')} BETWEEN DATE '2022-01-03' AND {AS_OF}
    GROUP BY 1, 2, 3
)
SELECT *, CAST(units AS DOUBLE) / nullif(sum(units) OVER (PARTITION BY week_id, cnt_country_code), 0) AS unit_share FROM w
"""

WEB_EVENTS_LATE_ROWS = f"""
WITH e AS (
    SELECT make_date(year, month, day) AS landing_date, {_utc_date('event_time')} AS event_date FROM web_events
    WHERE event_name IN ('product.page_display', 'product.purchased')
)
SELECT event_date, count(*) AS late_events, CAST(max(landing_date - event_date) AS INTEGER) AS max_delay_days
FROM e WHERE landing_date > event_date GROUP BY event_date
"""

SKU_IDENTITY_RESOLUTION = """
SELECT sku_idr_sku, min(sku_idr_sku) OVER (PARTITION BY sku_num_sku_r3) AS identity,
       count(*) OVER (PARTITION BY sku_num_sku_r3) AS members
FROM (SELECT DISTINCT sku_idr_sku, sku_num_sku_r3 FROM sku_master)
"""

FX_RATE_CONFLICTS = f"""
WITH r AS (
    SELECT from_currency, rate / nullif(base, 0) AS x, greatest(start_date, {START}) AS d_from,
           least(end_date, {AS_OF}) AS d_to
    FROM fx_rates WHERE rate_type = 'CLO' AND to_currency = 'EUR' AND end_date IS NOT NULL
),
d AS (
    SELECT from_currency, day, count(DISTINCT x) AS rates FROM (
        SELECT from_currency, x, CAST(unnest(generate_series(d_from, d_to, INTERVAL 1 DAY)) AS DATE) AS day
        FROM r WHERE d_from <= d_to)
    GROUP BY 1, 2 HAVING count(DISTINCT x) >= 2
),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY from_currency ORDER BY day) AS INTEGER) AS island FROM d)
SELECT from_currency, min(day) AS first_day, max(day) AS last_day, max(rates) AS rates FROM g GROUP BY from_currency, island
"""

TOP_MODELS_BY_COUNTRY = f"""
WITH {OFFLINE_SALES_CTE},
m AS (
    SELECT cnt_country_code, mdl_num_model_r3, CAST(sum(ca_offline) AS DECIMAL(38,6)) AS turnover_eur
    FROM offline WHERE day_week_start BETWEEN DATE '2023-07-03' AND DATE '2024-06-24' GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY cnt_country_code ORDER BY turnover_eur DESC, mdl_num_model_r3) AS rank FROM m)
SELECT cnt_country_code, CAST(rank AS INTEGER) AS rank, mdl_num_model_r3, turnover_eur FROM r WHERE rank <= 10
"""

CATEGORY_SALES_ROLLUP = f"""
WITH {OFFLINE_SALES_CTE},
cat AS (
    SELECT mdl_num_model_r3, min({{'un': unv_label IS NULL, 'u': unv_label, 'dn': dpt_label IS NULL, 'd': dpt_label}}) AS pair
    FROM sku_master WHERE org_fa = 1 GROUP BY 1
)
SELECT strftime(o.day_week_start, '%Y-%m') AS month, o.cnt_country_code,
       CASE WHEN cat.pair IS NULL THEN 'UNKNOWN' ELSE cat.pair.u END AS unv_label,
       CASE WHEN cat.pair IS NULL THEN 'UNKNOWN' ELSE cat.pair.d END AS dpt_label,
       CAST(sum(o.ca_offline) AS DECIMAL(38,6)) AS turnover_eur, CAST(sum(o.qty_item_offline) AS BIGINT) AS units,
       count(DISTINCT o.mdl_num_model_r3) AS models
FROM offline o LEFT JOIN cat USING (mdl_num_model_r3)
GROUP BY 1, 2, 3, 4
"""

ECO_TURNOVER_SHARE = f"""
WITH {OFFLINE_SALES_CTE}, co2 AS ({CO2_WEEKLY_IMPACT}),
eco AS (SELECT mdl_num_model_r3, week_id, max(CASE WHEN is_eco = 1 THEN 1 ELSE 0 END) AS e FROM co2
        WHERE mdl_num_model_r3 IS NOT NULL GROUP BY 1, 2),
g AS (
    SELECT o.cnt_country_code, substr(o.week_id, 1, 4) AS year, CAST(sum(o.ca_offline) AS DECIMAL(38,6)) AS turnover_eur,
           CAST(coalesce(sum(CASE WHEN eco.e = 1 THEN o.ca_offline END), 0) AS DECIMAL(38,6)) AS eco_turnover_eur,
           CAST(coalesce(sum(CASE WHEN eco.e IS NULL THEN o.ca_offline END), 0) AS DECIMAL(38,6)) AS unknown_turnover_eur
    FROM offline o LEFT JOIN eco USING (mdl_num_model_r3, week_id) GROUP BY 1, 2
)
SELECT *, CAST(eco_turnover_eur AS DOUBLE) / nullif(CAST(turnover_eur - unknown_turnover_eur AS DOUBLE), 0) AS eco_share
FROM g
"""

LISTED_NOT_SOLD = f"""
WITH {LISTING_DAYS_CTE},
sold AS (
    SELECT DISTINCT t.but_idr_business_unit, s.mdl_num_model_r3,
           CAST(date_trunc('week', {_utc_date('t.the_date_transaction')}) AS DATE) AS monday
    FROM till_lines t JOIN sku_master s USING (sku_idr_sku)
    WHERE t.the_to_type = 'offline' AND t.f_qty_item > 0
)
SELECT DISTINCT l.but_idr_business_unit, l.mdl_num_model_r3, {_week('l.monday')} AS week_id
FROM listing_weeks l
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.but_idr_business_unit = l.but_idr_business_unit
                  AND s.mdl_num_model_r3 = l.mdl_num_model_r3 AND s.monday = l.monday)
"""

SOLD_WITHOUT_LISTING = f"""
WITH lines AS (
    SELECT DISTINCT t.tdt_num_line, t.but_idr_business_unit, u.but_num_business_unit AS site_id, s.mdl_num_model_r3,
           {_utc_date('t.the_date_transaction')} AS sale_date, t.f_qty_item, t.the_date_transaction, t.sku_idr_sku
    FROM till_lines t
    JOIN store_units u USING (but_idr_business_unit)
    JOIN sku_master s USING (sku_idr_sku)
    WHERE t.the_to_type = 'offline' AND {_utc_date('t.the_date_transaction')} BETWEEN DATE '2022-01-03' AND {AS_OF}
),
periods AS (
    SELECT DISTINCT l.site_id, s.mdl_num_model_r3, {_utc_date('p.availability_starts')} AS d_from,
           {_utc_date('p.availability_ends')} AS d_to
    FROM (SELECT site_id, article_id, unnest(availability_period) AS p FROM store_listings) l
    JOIN sku_master s ON CAST(s.sku_num_sku_r3 AS VARCHAR) = ltrim(l.article_id, '0')
    WHERE p.availability_starts IS NOT NULL AND p.availability_ends IS NOT NULL
)
SELECT but_idr_business_unit, mdl_num_model_r3, count(*) AS lines, CAST(sum(f_qty_item) AS BIGINT) AS units
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE p.site_id = l.site_id AND p.mdl_num_model_r3 = l.mdl_num_model_r3
                  AND l.sale_date BETWEEN p.d_from AND p.d_to)
GROUP BY 1, 2
"""

LIFESTAGE_ACTIVE_MODELS_WEEKLY = f"""
WITH i AS ({LIFESTAGE_INTERVALS}),
w AS (SELECT DISTINCT {_week('d')} AS week_id FROM (
          SELECT CAST(unnest(generate_series(DATE '2022-01-03', DATE '2024-06-24', INTERVAL 7 DAY)) AS DATE) AS d))
SELECT i.sales_org_text, w.week_id, count(DISTINCT i.model_r3) AS active_models
FROM i JOIN w ON w.week_id BETWEEN i.week_start AND i.week_end
GROUP BY 1, 2
"""

LIFESTAGE_INTERVAL_MERGE = f"""
WITH i AS (SELECT DISTINCT model_r3, sales_org_text, date_begin, date_end FROM ({LIFESTAGE_INTERVALS})),
f AS (
    SELECT *, max(date_end) OVER (PARTITION BY model_r3, sales_org_text ORDER BY date_begin, date_end
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM i
),
n AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR date_begin > reach + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY model_r3, sales_org_text ORDER BY date_begin, date_end ROWS UNBOUNDED PRECEDING) AS period
    FROM f
)
SELECT model_r3, sales_org_text, min(date_begin) AS date_begin, max(date_end) AS date_end, count(*) AS intervals
FROM n GROUP BY model_r3, sales_org_text, period
"""

STORE_WEEKLY_TURNOVER = f"""
WITH c AS ({CURRENCY_CONVERSION_LINES}),
l AS (
    SELECT DISTINCT tdt_num_line, but_idr_business_unit, sku_idr_sku, the_date_transaction, f_qty_item FROM till_lines
    WHERE the_to_type = 'offline' AND {_utc_date('the_date_transaction')} BETWEEN DATE '2022-01-03' AND {AS_OF}
)
SELECT l.but_idr_business_unit, {_week(_utc_date('l.the_date_transaction'))} AS week_id,
       CAST(sum(c.turnover_eur) AS DECIMAL(38,6)) AS turnover_eur, CAST(sum(l.f_qty_item) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT s.mdl_num_model_r3) AS models
FROM c JOIN l USING (tdt_num_line) LEFT JOIN sku_master s USING (sku_idr_sku)
GROUP BY 1, 2
"""

PRICE_DISPERSION_BY_MODEL = f"""
WITH c AS ({CURRENCY_CONVERSION_LINES}),
l AS (SELECT DISTINCT tdt_num_line, sku_idr_sku, cnt_idr_country FROM till_lines
      WHERE the_to_type = 'offline' AND f_qty_item > 0)
SELECT s.mdl_num_model_r3, k.cnt_country_code, count(*) AS lines, min(CAST(c.unit_price_eur AS DOUBLE)) AS min_price,
       max(CAST(c.unit_price_eur AS DOUBLE)) AS max_price, avg(CAST(c.unit_price_eur AS DOUBLE)) AS mean_price,
       coalesce(stddev_pop(CAST(c.unit_price_eur AS DOUBLE)), 0.0) AS stddev_price
FROM c JOIN l USING (tdt_num_line)
JOIN countries k ON k.cnt_idr_country = l.cnt_idr_country AND k.cnt_country_code IN {SCOPE_CODES}
JOIN sku_master s ON s.sku_idr_sku = l.sku_idr_sku
GROUP BY 1, 2
"""

TILL_LINES_VALIDATED_READ = f"""
SELECT tdt_num_line, reason IS NULL AS is_valid, reason FROM (
    SELECT tdt_num_line,
           CASE WHEN cnt_idr_country IS NULL OR cnt_idr_country NOT IN (SELECT cnt_idr_country FROM countries) THEN 'country'
                WHEN cur_idr_currency IS NULL OR cur_idr_currency NOT IN (SELECT cur_idr_currency FROM countries) THEN 'currency'
                WHEN sku_idr_sku NOT IN (SELECT sku_idr_sku FROM sku_master) THEN 'sku'
                WHEN the_to_type IS NULL THEN 'type'
                WHEN f_pri_regular_sales_unit < 0 THEN 'price'
                WHEN the_date_transaction > TIMESTAMPTZ '2024-06-30 23:59:59+00' THEN 'future'
                WHEN year <> year({_utc_date('the_date_transaction')}) THEN 'year'
           END AS reason
    FROM till_lines
)
"""

LATE_LINES_CATCHUP = f"""
WITH n AS (
    SELECT DISTINCT tdt_num_line, the_date_transaction, f_qty_item, tdt_upd_date FROM till_lines
    WHERE tdt_upd_date > TIMESTAMPTZ '2024-05-31 00:00:00+00'
)
SELECT {_week(_utc_date('the_date_transaction'))} AS week_id, count(DISTINCT tdt_num_line) AS new_lines,
       count(DISTINCT CASE WHEN {_week(_utc_date('the_date_transaction'))} < '202422' THEN tdt_num_line END) AS late_lines,
       CAST(sum(f_qty_item) AS BIGINT) AS qty
FROM n GROUP BY 1
"""

WEB_EVENTS_STREAM_FUNNEL = f"""
WITH e AS (
    SELECT DISTINCT * FROM web_events
    WHERE event_name IN ('product.page_display', 'product.purchased') AND regexp_full_match(product_id, '[0-9]+')
)
SELECT TRY_CAST(product_id AS BIGINT) AS productSKU, partition_0 AS country, {_utc_date('event_time')} AS event_date,
       count(*) FILTER (WHERE event_name = 'product.page_display') AS views,
       count(*) FILTER (WHERE event_name = 'product.purchased') AS purchases,
       count(DISTINCT visit_id) AS visits
FROM e WHERE TRY_CAST(product_id AS BIGINT) IS NOT NULL
GROUP BY 1, 2, 3
"""

TILL_LINES_STREAM_DAILY_SALES = f"""
SELECT but_idr_business_unit, cur_idr_currency, {_utc_date('the_date_transaction')} AS sale_date,
       CAST(sum(f_to_tax_in) AS DECIMAL(28,2)) AS turnover, CAST(sum(f_qty_item) AS BIGINT) AS units,
       count(DISTINCT tdt_num_line) AS lines
FROM (SELECT DISTINCT * FROM till_lines WHERE the_to_type = 'offline')
GROUP BY 1, 2, 3
"""

SESSION_LANDING_DELAY_MONITOR = """
WITH s AS (
    SELECT make_date(year, month, day) AS landing_date, partition_0 AS country,
           TRY_CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d
    FROM web_sessions
)
SELECT landing_date, country, count(*) AS sessions, count(*) FILTER (WHERE d < landing_date) AS late_sessions,
       count(*) FILTER (WHERE d IS NULL) AS invalid_dates, CAST(max(landing_date - d) AS INTEGER) AS max_delay_days
FROM s GROUP BY 1, 2
"""

TILL_LINES_COMPACTION = "SELECT * FROM till_lines"

ENRICHMENT_CTE = f"""
{OFFLINE_SALES_CTE},
{LISTING_DAYS_CTE},
stores_weekly AS (
    SELECT {_week('monday')} AS week_id, mdl_num_model_r3, cnt_country_code, count(*) AS count_stores
    FROM listing_weeks GROUP BY ALL
),
hier AS ({PRODUCT_HIERARCHY}),
rev AS ({REVIEW_SUMMARY}),
co2 AS ({CO2_WEEKLY_IMPACT}),
enriched AS (
    SELECT o.mdl_num_model_r3, o.dsm_code, h.brd_type_brand_libelle, h.brd_label_brand, h.mdl_label, o.day_week_start,
           o.week_id, o.cnt_country_code, CAST(o.r3_unit_price AS DECIMAL(38,18)) AS euro_unit_price,
           o.ca_offline AS ca_offline_euro, o.margin_estimate_offline AS margin_offline_euro, o.qty_item_offline,
           rev.nb_view, rev.av_rate, sw.count_stores, co2.impact_co2, co2.co2_eval, co2.is_eco,
           h.sector_purch_id, h.sector_purch_label, h.departement_purch_id, h.departement_purch_label,
           h.subdepart_purch_id, h.subdepart_purch_label, h.merchandise_category_id, h.merchandise_category_label,
           h.merch_cat_prod2_id, h.merch_cat_prod2_label
    FROM offline o
    LEFT JOIN hier h ON h.mdl_num_model_r3 = o.mdl_num_model_r3
    LEFT JOIN rev ON rev.r3_code = o.mdl_num_model_r3 AND rev.country = o.cnt_country_code
    LEFT JOIN stores_weekly sw ON sw.week_id = o.week_id AND sw.mdl_num_model_r3 = o.mdl_num_model_r3
                               AND sw.cnt_country_code = o.cnt_country_code
    LEFT JOIN co2 ON co2.week_id = o.week_id AND co2.mdl_num_model_r3 = o.mdl_num_model_r3
)
"""

OFFLINE_ENRICHMENT_LOAD = f"WITH {ENRICHMENT_CTE} SELECT * FROM enriched"

DASHBOARD = f"""
WITH {ENRICHMENT_CTE},
life AS ({LIFESTAGE_WEEKS_LOAD}),
dig AS ({DIGITAL_PERFORMANCE_LOAD})
SELECT CAST(e.mdl_num_model_r3 AS VARCHAR) AS mdl_num_model_r3, e.dsm_code, e.brd_type_brand_libelle, e.brd_label_brand,
       e.mdl_label, e.day_week_start, e.week_id, e.cnt_country_code, e.euro_unit_price, e.ca_offline_euro,
       e.margin_offline_euro, e.qty_item_offline, d.product_qty_digital, d.product_margin_digital,
       d.product_revenue_digital, e.nb_view, e.av_rate, e.count_stores, e.impact_co2, e.co2_eval, e.is_eco,
       d.has_product_view, d.has_product_purchase, d.unique_product_visits_trans, e.sector_purch_id,
       e.sector_purch_label, e.departement_purch_id, e.departement_purch_label, e.subdepart_purch_id,
       e.subdepart_purch_label, e.merchandise_category_id, e.merchandise_category_label, e.merch_cat_prod2_id,
       e.merch_cat_prod2_label,
       CASE WHEN e.week_id BETWEEN l.week_start AND l.week_end THEN 1 ELSE 0 END AS flag_lifestage1,
       TIMESTAMP '2024-06-30 06:00:00' AS _processing_time
FROM enriched e
JOIN life l ON l.mdl_num_model_r3 = e.mdl_num_model_r3
LEFT JOIN dig d ON d.productSKU = e.mdl_num_model_r3 AND d.week_id = e.week_id AND d.country = e.cnt_country_code
"""

RANGE_TAIL_MODELS = f"""
WITH offline AS ({OFFLINE_SALES_WEEKLY_LOAD}), online AS ({ONLINE_SALES_WEEKLY_LOAD}),
models AS (
    SELECT cnt_country_code, mdl_num_model_r3, coalesce(sum(eur), 0) AS turnover_eur
    FROM (
        SELECT cnt_country_code, mdl_num_model_r3, week_id, ca_offline AS eur FROM offline
        UNION ALL SELECT cnt_country_code, mdl_num_model_r3, week_id, ca_digital FROM online
    ) WHERE week_id BETWEEN '202327' AND '202426' GROUP BY ALL
),
ordered AS (
    SELECT *, row_number() OVER w AS position, sum(turnover_eur) OVER (w ROWS UNBOUNDED PRECEDING) AS running_eur,
           count(*) OVER (PARTITION BY cnt_country_code) AS country_models, sum(turnover_eur) OVER (PARTITION BY cnt_country_code) AS country_turnover_eur
    FROM models WINDOW w AS (PARTITION BY cnt_country_code ORDER BY turnover_eur, mdl_num_model_r3)
)
SELECT cnt_country_code, mdl_num_model_r3, position, turnover_eur, running_eur, country_models, country_turnover_eur
FROM ordered WHERE country_turnover_eur > 0 AND running_eur * 100 <= country_turnover_eur * 3
"""

LATE_SALES_MISSED_BY_HISTORY = f"""
WITH converted AS ({CURRENCY_CONVERSION_LINES}),
sold AS (
    SELECT t.tdt_num_line, c.cnt_country_code, {_utc_date("t.the_date_transaction")} AS day, min(t.tdt_upd_date) AS landed
    FROM till_lines t JOIN countries c USING (cnt_idr_country) JOIN sku_master USING (sku_idr_sku)
    WHERE t.the_to_type = 'offline' AND c.cnt_country_code IN {SCOPE_CODES} AND {_utc_date("t.the_date_transaction")} BETWEEN {START} AND {AS_OF}
    GROUP BY ALL
),
lines AS (
    SELECT {_week("day")} AS week_id, cnt_country_code, turnover_eur,
           coalesce(landed AT TIME ZONE 'UTC' > date_trunc('week', day) + INTERVAL 41 DAY + INTERVAL 6 HOUR, false) AS missed
    FROM sold JOIN converted USING (tdt_num_line)
)
SELECT week_id, cnt_country_code, count(*) AS lines, count(*) FILTER (missed) AS missed_lines, sum(turnover_eur) AS turnover_eur,
       coalesce(sum(turnover_eur) FILTER (missed), 0) AS missed_turnover_eur, count(*) FILTER (missed) / count(*) AS missed_share
FROM lines WHERE week_id < {CUTOFF_WEEK} GROUP BY ALL
"""

STORE_LISTING_OPPORTUNITIES = f"""
WITH scores AS ({COUNTRY_EXIT_RATE_SCORES}), spans AS ({LIFESTAGE_WEEKS_LOAD}),
periods AS (
    SELECT site_id, ltrim(article_id, '0') AS article, unnest(availability_period) AS p FROM store_listings
),
listed AS (
    SELECT DISTINCT site_id, s.mdl_num_model_r3
    FROM periods JOIN sku_master s ON CAST(s.sku_num_sku_r3 AS VARCHAR) = article
    WHERE {_utc_date("p.availability_starts")} <= {_utc_date("p.availability_ends")}
      AND {_utc_date("p.availability_starts")} <= DATE '2024-06-30' AND {_utc_date("p.availability_ends")} >= DATE '2024-06-24'
),
ranked AS (
    SELECT u.but_idr_business_unit, s.mdl_num_model_r3, s.exit_rate, s.score,
           row_number() OVER (PARTITION BY u.but_idr_business_unit ORDER BY s.exit_rate DESC, s.mdl_num_model_r3) AS rank
    FROM store_units u JOIN scores s USING (cnt_country_code) JOIN spans l USING (mdl_num_model_r3)
    WHERE u.but_num_typ_but = 7 AND u.but_closed = 0 AND s.exit_rate IS NOT NULL AND '202426' BETWEEN l.week_start AND l.week_end
      AND NOT EXISTS (SELECT 1 FROM listed x WHERE x.site_id = u.but_num_business_unit AND x.mdl_num_model_r3 = s.mdl_num_model_r3)
)
SELECT but_idr_business_unit, CAST(rank AS INTEGER) AS rank, mdl_num_model_r3, exit_rate, score FROM ranked WHERE rank <= 10
"""

MODEL_DEPARTMENT_CTE = """
trees AS (
    SELECT mdl_num_model_r3, min({'un': unv_label IS NULL, 'u': unv_label, 'dn': dpt_label IS NULL, 'd': dpt_label}) AS pair
    FROM sku_master WHERE org_fa = 1 GROUP BY 1
)
"""

BOUGHT_INSTEAD = f"""
WITH {VISITS_CTE},
met AS (SELECT visitUniqueId, productSKU, max(has_product_view) AS v, max(has_product_purchase) AS p FROM visits GROUP BY 1, 2),
passed AS (SELECT visitUniqueId, productSKU, count(*) OVER (PARTITION BY productSKU) AS n FROM met WHERE v = 1 AND p = 0)
SELECT a.productSKU AS mdl_num_model_r3, b.productSKU AS instead_model, count(*) AS visits, a.n AS passed_over_visits, count(*) / a.n AS share
FROM passed a JOIN met b ON a.visitUniqueId = b.visitUniqueId AND b.p = 1
GROUP BY a.productSKU, b.productSKU, a.n
"""

LOW_NOTE_REVIEW_TERMS = f"""
WITH {MODEL_DEPARTMENT_CTE},
r AS (
    SELECT v.id, v.note <= 2 AS low, CASE WHEN t.pair IS NULL THEN 'UNKNOWN' ELSE t.pair.d END AS dpt_label,
           list_distinct(regexp_extract_all(lower(coalesce(title, '')), '[\\p{{L}}\\p{{M}}]+')
                         || regexp_extract_all(lower(coalesce(body, '')), '[\\p{{L}}\\p{{M}}]+')) AS words
    FROM (SELECT *, TRY_CAST(trim(product_code) AS BIGINT) AS model FROM reviews
          WHERE note IS NOT NULL AND unpublished_at IS NULL AND regexp_full_match(trim(product_code), '[+-]?[0-9]+')) v
    LEFT JOIN trees t ON t.mdl_num_model_r3 = v.model WHERE v.model IS NOT NULL
),
totals AS (SELECT dpt_label, count(*) AS n, count_if(low) AS n_low FROM r GROUP BY 1),
w AS (SELECT dpt_label, word, count(*) AS reviews, CAST(count_if(low) AS BIGINT) AS low_reviews
      FROM (SELECT dpt_label, low, unnest(words) AS word FROM r) GROUP BY 1, 2)
SELECT w.*, (w.low_reviews / nullif(t.n_low, 0)) / (w.reviews / t.n) AS lift
FROM w JOIN totals t ON t.dpt_label IS NOT DISTINCT FROM w.dpt_label
"""

STORE_DEPARTMENT_PERFORMANCE = f"""
WITH {LISTING_DAYS_CTE}, {MODEL_DEPARTMENT_CTE}, eur AS ({CURRENCY_CONVERSION_LINES}),
lines AS (SELECT DISTINCT tdt_num_line, but_idr_business_unit, sku_idr_sku, {_utc_date('the_date_transaction')} AS day
          FROM till_lines WHERE the_to_type = 'offline'),
sales AS (
    SELECT l.but_idr_business_unit, s.mdl_num_model_r3, CAST(date_trunc('week', l.day) AS DATE) AS monday, sum(e.turnover_eur) AS eur
    FROM lines l JOIN eur e USING (tdt_num_line) JOIN sku_master s USING (sku_idr_sku) GROUP BY 1, 2, 3
),
weeks AS (
    SELECT l.*, coalesce(s.eur, 0) AS eur, avg(CAST(coalesce(s.eur, 0) AS DOUBLE)) OVER (PARTITION BY l.cnt_country_code, l.mdl_num_model_r3, l.monday) AS expected
    FROM listing_weeks l LEFT JOIN sales s USING (but_idr_business_unit, mdl_num_model_r3, monday)
    WHERE {_week('l.monday')} BETWEEN '202327' AND '202426'
)
SELECT w.but_idr_business_unit, CASE WHEN t.pair IS NULL THEN 'UNKNOWN' ELSE t.pair.d END AS dpt_label,
       count(DISTINCT w.mdl_num_model_r3) AS listed_models, CAST(sum(w.eur) AS DECIMAL(38,6)) AS turnover_eur, sum(w.expected) AS expected_eur,
       CAST(sum(w.eur) AS DOUBLE) / CASE WHEN round(sum(w.expected), 6) <> 0 THEN sum(w.expected) END AS performance
FROM weeks w LEFT JOIN trees t USING (mdl_num_model_r3) GROUP BY 1, 2
"""

MODEL_RENEWAL_COMPARISON = f"""
WITH life AS ({LIFESTAGE_WEEKS_LOAD}), offline AS ({OFFLINE_SALES_WEEKLY_LOAD}), online AS ({ONLINE_SALES_WEEKLY_LOAD}),
m AS (
    SELECT DISTINCT s.dsm_code, s.mdl_num_model_r3, l.day_week_start AS launch FROM sku_master s JOIN life l USING (mdl_num_model_r3)
    WHERE s.dsm_code IS NOT NULL AND l.day_week_start BETWEEN DATE '2022-01-03' AND DATE '2024-01-01'
),
pairs AS (
    SELECT a.*, b.mdl_num_model_r3 AS previous_model, b.launch AS previous_launch FROM m a JOIN m b ON b.dsm_code = a.dsm_code AND b.launch < a.launch
    QUALIFY row_number() OVER (PARTITION BY a.dsm_code, a.mdl_num_model_r3 ORDER BY b.launch DESC, b.mdl_num_model_r3 DESC) = 1
),
sold AS (
    SELECT mdl_num_model_r3 AS model, strptime(week_id || '1', '%G%V%u')::DATE AS monday, qty_item_offline AS q, ca_offline AS t, margin_estimate_offline AS g FROM offline
    UNION ALL SELECT mdl_num_model_r3, strptime(week_id || '1', '%G%V%u')::DATE, qty_item_digital, ca_digital, margin_online_euro FROM online
),
own AS (SELECT m.mdl_num_model_r3 AS model, coalesce(sum(q), 0) AS q, coalesce(sum(t), 0) AS t, coalesce(sum(g), 0) AS g
        FROM (SELECT DISTINCT mdl_num_model_r3, launch FROM m) m LEFT JOIN sold s ON s.model = m.mdl_num_model_r3 AND s.monday >= launch AND s.monday < launch + 182 GROUP BY 1)
SELECT p.dsm_code, p.mdl_num_model_r3, p.previous_model, p.launch, p.previous_launch, CAST(a.q AS BIGINT) AS units, a.t AS turnover_eur, a.g AS margin_eur,
       CAST(b.q AS BIGINT) AS previous_units, b.t AS previous_turnover_eur, b.g AS previous_margin_eur,
       coalesce((SELECT sum(t) FROM sold s WHERE s.model = p.previous_model AND s.monday >= p.launch AND s.monday < p.launch + 182), 0) AS overlap_turnover_eur
FROM pairs p JOIN own a ON a.model = p.mdl_num_model_r3 JOIN own b ON b.model = p.previous_model
"""

DASHBOARD_SALES_RECONCILIATION = f"""
WITH {RATES_ON_AS_OF}, life AS ({LIFESTAGE_WEEKS_LOAD}), offline AS ({OFFLINE_SALES_WEEKLY_LOAD}),
rows AS (
    SELECT 'till_lines' AS source, tdt_num_line AS line, the_date_transaction AS ts, cnt_idr_country, cur_idr_currency, sku_idr_sku, f_to_tax_in,
           the_to_type IS NOT DISTINCT FROM 'offline' AS channel, true AS unit, false AS online FROM till_lines
    UNION ALL
    SELECT 'delivery_lines', dlv_num_line, the_date_transaction, cnt_idr_country, cur_idr_currency, sku_idr_sku, f_to_tax_in,
           rdt_reallocated_digital_type IS NOT NULL, but_idr_business_unit_economical IS NOT NULL
               AND but_idr_business_unit_economical IN (SELECT but_idr_business_unit FROM store_units),
           rdt_reallocated_digital_type IS DISTINCT FROM 'DigitalInStore' FROM delivery_lines
),
numbered AS (SELECT *, {_utc_date('ts')} AS day, row_number() OVER (PARTITION BY source, line) AS copy FROM rows),
judged AS (
    SELECT r.source, strftime(r.day, '%Y-%m') AS month, r.cur_idr_currency, r.f_to_tax_in,
        CASE WHEN copy > 1 THEN 'repeat' WHEN NOT channel THEN 'channel' WHEN day NOT BETWEEN {START} AND {AS_OF} THEN 'date'
             WHEN ctry.cnt_idr_country IS NULL THEN 'country' WHEN cur.cur_idr_currency IS NULL THEN 'currency' WHEN s.sku_idr_sku IS NULL THEN 'sku'
             WHEN NOT unit THEN 'unit' WHEN cur.cur_code_currency <> 'EUR' AND rates.rate_currency IS NULL THEN 'rate'
             WHEN life.mdl_num_model_r3 IS NULL THEN 'lifestage' WHEN online AND o.week_id IS NULL THEN 'online only' ELSE 'shown' END AS outcome
    FROM numbered r LEFT JOIN ctry USING (cnt_idr_country) LEFT JOIN cur ON cur.cur_idr_currency = r.cur_idr_currency
    LEFT JOIN rates ON rates.rate_currency = cur.cur_code_currency LEFT JOIN sku_master s ON s.sku_idr_sku = r.sku_idr_sku
    LEFT JOIN life ON life.mdl_num_model_r3 = s.mdl_num_model_r3
    LEFT JOIN (SELECT DISTINCT mdl_num_model_r3, cnt_country_code, week_id FROM offline) o
      ON o.mdl_num_model_r3 = s.mdl_num_model_r3 AND o.cnt_country_code = ctry.cnt_country_code AND o.week_id = {_week('r.day')}
)
SELECT source, month, cur_idr_currency, outcome, count(*) AS lines, sum(f_to_tax_in) AS turnover_local FROM judged GROUP BY 1, 2, 3, 4
"""


def _half(week: str) -> str:
    return f"(substr({week}, 1, 4) || CASE WHEN substr({week}, 5, 2) <= '26' THEN '-H1' ELSE '-H2' END)"


#: Half-years with the days that their reviews may have.
REVIEW_YEARS = {
    "2022-H1": "DATE '2021-07-03' AND DATE '2022-07-03'", "2022-H2": "DATE '2022-01-01' AND DATE '2023-01-01'",
    "2023-H1": "DATE '2022-07-02' AND DATE '2023-07-02'", "2023-H2": "DATE '2022-12-31' AND DATE '2023-12-31'",
    "2024-H1": "DATE '2023-06-30' AND DATE '2024-06-30'",
}
HALF_YEAR_RATINGS = " UNION ALL ".join(
    f"SELECT '{half}' AS half_year, r3_code, rating FROM ({KPI_RATING.replace(REVIEW_YEARS['2024-H1'], days)})" for half, days in REVIEW_YEARS.items()
)


def _half_score(column: str, name: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL THEN 10.0 * percent_rank() OVER (PARTITION BY half_year, {column} IS NULL ORDER BY round({column}, 6)) END AS {name}"


HALF_YEAR_PRODUCT_SCORES = f"""
WITH {COUNTED_KEYS_CTE}, online AS ({ONLINE_SALES_WEEKLY_LOAD}), {CO2_LARGEST_CTE}, {VISITS_CTE},
e AS (SELECT {_half('week_id')} AS half_year, mdl_num_model_r3, CAST(sum(q) AS DOUBLE) / nullif(sum(count_stores), 0) AS exit_rate,
             CAST(sum(t) AS DOUBLE) / nullif(sum(count_stores), 0) AS turnover_per_store FROM counted GROUP BY 1, 2),
off AS (SELECT mdl_num_model_r3, cnt_country_code, week_id, sum(margin_estimate_offline) AS m, sum(qty_item_offline) AS q FROM offline GROUP BY 1, 2, 3),
onl AS (SELECT mdl_num_model_r3, cnt_country_code, week_id, sum(margin_online_euro) AS m_on, sum(qty_item_digital) AS q_on FROM online GROUP BY 1, 2, 3),
s AS (SELECT {_half('week_id')} AS half_year, mdl_num_model_r3, CAST(sum(coalesce(m, 0) + coalesce(m_on, 0)) AS DOUBLE)
             / nullif(CAST(sum(impact * (coalesce(q, 0) + coalesce(q_on, 0))) AS DOUBLE), 0) AS sustainability
      FROM off LEFT JOIN onl USING (mdl_num_model_r3, cnt_country_code, week_id) JOIN impact USING (mdl_num_model_r3, week_id) GROUP BY 1, 2),
c AS (SELECT {_half('week_id')} AS half_year, productSKU AS mdl_num_model_r3, CAST(sum(has_product_purchase) AS DOUBLE) / nullif(sum(has_product_view), 0) AS conversion
      FROM funnel GROUP BY 1, 2),
r AS (SELECT half_year, r3_code AS mdl_num_model_r3, rating FROM ({HALF_YEAR_RATINGS})),
k AS (SELECT * FROM e FULL JOIN s USING (half_year, mdl_num_model_r3) FULL JOIN c USING (half_year, mdl_num_model_r3) FULL JOIN r USING (half_year, mdl_num_model_r3)
      WHERE half_year BETWEEN '2022-H1' AND '2024-H1' AND coalesce(exit_rate, turnover_per_store, rating, sustainability, conversion) IS NOT NULL),
p AS (SELECT half_year, mdl_num_model_r3, {_half_score('exit_rate', 'score_exit_rate')}, {_half_score('turnover_per_store', 'score_turnover')}, {_half_score('rating', 'score_rating')},
             {_half_score('sustainability', 'score_sustainability')}, {_half_score('conversion', 'score_conversion')} FROM k),
g AS (
    SELECT *, CASE WHEN score_exit_rate IS NULL THEN score_turnover WHEN score_turnover IS NULL THEN score_exit_rate ELSE (score_exit_rate + score_turnover) / 2 END AS economic,
           (coalesce(0.3 * economic, 0) + coalesce(0.3 * score_rating, 0) + coalesce(0.3 * score_sustainability, 0) + coalesce(0.1 * score_conversion, 0))
           / ((economic IS NOT NULL)::INT * 0.3 + (score_rating IS NOT NULL)::INT * 0.3 + (score_sustainability IS NOT NULL)::INT * 0.3 + (score_conversion IS NOT NULL)::INT * 0.1) AS global_score
    FROM p
)
SELECT a.* EXCLUDE (economic), b.global_score AS previous_global_score
FROM g a LEFT JOIN g b ON b.mdl_num_model_r3 = a.mdl_num_model_r3
    AND b.half_year = CASE WHEN a.half_year LIKE '%H2' THEN replace(a.half_year, 'H2', 'H1') ELSE (substr(a.half_year, 1, 4)::INT - 1) || '-H2' END
"""

RETURNED_BY_NAME = {
    "bought_instead": BOUGHT_INSTEAD,
    "low_note_review_terms": LOW_NOTE_REVIEW_TERMS,
    "store_department_performance": STORE_DEPARTMENT_PERFORMANCE,
    "model_renewal_comparison": MODEL_RENEWAL_COMPARISON,
    "dashboard_sales_reconciliation": DASHBOARD_SALES_RECONCILIATION,
    "half_year_product_scores": HALF_YEAR_PRODUCT_SCORES,
    "range_tail_models": RANGE_TAIL_MODELS,
    "late_sales_missed_by_history": LATE_SALES_MISSED_BY_HISTORY,
    "store_listing_opportunities": STORE_LISTING_OPPORTUNITIES,
    "euro_rates": EURO_RATES,
    "sku_label_fallback": SKU_LABEL_FALLBACK,
    "product_hierarchy": PRODUCT_HIERARCHY,
    "co2_weekly_impact": CO2_WEEKLY_IMPACT,
    "review_summary": REVIEW_SUMMARY,
    "lifestage_intervals": LIFESTAGE_INTERVALS,
    "lifestage_weeks_load": LIFESTAGE_WEEKS_LOAD,
    "availability_periods": AVAILABILITY_PERIODS,
    "currency_conversion_lines": CURRENCY_CONVERSION_LINES,
    "till_sales_weekly": TILL_SALES_WEEKLY,
    "instore_digital_sales_weekly": INSTORE_DIGITAL_SALES_WEEKLY,
    "offline_sales_weekly_load": OFFLINE_SALES_WEEKLY_LOAD,
    "online_sales_weekly_load": ONLINE_SALES_WEEKLY_LOAD,
    "store_coverage_weekly_load": STORE_COVERAGE_WEEKLY_LOAD,
    "ga_sessions_ingest": GA_SESSIONS_INGEST,
    "ga_sessions_stream_flatten": GA_SESSIONS_INGEST,
    "web_events_ingest": WEB_EVENTS_INGEST,
    "visit_consolidation_ingest": VISIT_CONSOLIDATION_INGEST,
    "web_funnel_weekly_load": WEB_FUNNEL_WEEKLY_LOAD,
    "digital_performance_load": DIGITAL_PERFORMANCE_LOAD,
    "kpi_rating": KPI_RATING,
    "kpi_conversion": KPI_CONVERSION,
    "kpi_exit_rate": KPI_EXIT_RATE,
    "kpi_turnover_per_store": KPI_TURNOVER_PER_STORE,
    "kpi_sustainability": KPI_SUSTAINABILITY,
    "kpi_percentile_scores": KPI_PERCENTILE_SCORES,
    "model_kpis": MODEL_KPIS,
    "product_global_score": PRODUCT_GLOBAL_SCORE,
    "country_exit_rate_scores": COUNTRY_EXIT_RATE_SCORES,
    "conversion_by_country_week": CONVERSION_BY_COUNTRY_WEEK,
    "sku_model_key_check": SKU_MODEL_KEY_CHECK,
    "review_note_range_check": REVIEW_NOTE_RANGE_CHECK,
    "country_code_length_check": COUNTRY_CODE_LENGTH_CHECK,
    "impact_flag_check": IMPACT_FLAG_CHECK,
    "orphan_sku_lines": ORPHAN_SKU_LINES,
    "model_code_collisions": MODEL_CODE_COLLISIONS,
    "repeated_lines_report": REPEATED_LINES_REPORT,
    "review_monthly_trend": REVIEW_MONTHLY_TREND,
    "returns_rate_by_model": RETURNS_RATE_BY_MODEL,
    "channel_mix_weekly": CHANNEL_MIX_WEEKLY,
    "web_events_late_rows": WEB_EVENTS_LATE_ROWS,
    "sku_identity_resolution": SKU_IDENTITY_RESOLUTION,
    "fx_rate_conflicts": FX_RATE_CONFLICTS,
    "top_models_by_country": TOP_MODELS_BY_COUNTRY,
    "category_sales_rollup": CATEGORY_SALES_ROLLUP,
    "eco_turnover_share": ECO_TURNOVER_SHARE,
    "listed_not_sold": LISTED_NOT_SOLD,
    "sold_without_listing": SOLD_WITHOUT_LISTING,
    "lifestage_active_models_weekly": LIFESTAGE_ACTIVE_MODELS_WEEKLY,
    "lifestage_interval_merge": LIFESTAGE_INTERVAL_MERGE,
    "store_weekly_turnover": STORE_WEEKLY_TURNOVER,
    "price_dispersion_by_model": PRICE_DISPERSION_BY_MODEL,
    "till_lines_validated_read": TILL_LINES_VALIDATED_READ,
    "late_lines_catchup": LATE_LINES_CATCHUP,
    "web_events_stream_funnel": WEB_EVENTS_STREAM_FUNNEL,
    "till_lines_stream_daily_sales": TILL_LINES_STREAM_DAILY_SALES,
    "session_landing_delay_monitor": SESSION_LANDING_DELAY_MONITOR,
    "till_lines_compaction": TILL_LINES_COMPACTION,
    "offline_enrichment_load": OFFLINE_ENRICHMENT_LOAD,
    "dashboard_weekly_refresh": DASHBOARD,
    "dashboard_full_refresh": DASHBOARD,
}
