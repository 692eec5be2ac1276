-- Order-to-cash diagnosis and process statements, in Spark SQL.
-- The order table is bound by name through the :orders parameter.
-- Durations are exact microsecond differences of TIMESTAMP_NTZ values, in days;
-- means are rounded to 2 decimals, halves away from zero.

-- name: duplicate_keys
SELECT order_id, count(*) AS times_seen
FROM IDENTIFIER(:orders)
GROUP BY order_id
HAVING count(*) > 1
ORDER BY times_seen DESC, order_id;

-- name: missing_region_count
SELECT count_if(region IS NULL OR region = '') AS rows_missing_region
FROM IDENTIFIER(:orders);

-- name: invalid_value_counts
SELECT count_if(amount <= 0) AS bad_amount_rows,
       count_if(unit_price = 0) AS zero_price_rows
FROM IDENTIFIER(:orders);

-- name: out_of_order_rows
SELECT order_id, order_date, ship_date
FROM IDENTIFIER(:orders)
WHERE ship_date < order_date;

-- name: spelling_profile
SELECT category AS raw_category, count(*) AS rows
FROM IDENTIFIER(:orders)
GROUP BY category
ORDER BY lower(category), category;

-- name: step_durations
SELECT
  round(sum(cast(cast(approval_date - order_date AS INTERVAL SECOND) AS DECIMAL(38,6)))
        / nullif(count(approval_date - order_date), 0) / 864, 0) / 100 AS order_to_approval,
  round(sum(cast(cast(ship_date - approval_date AS INTERVAL SECOND) AS DECIMAL(38,6)))
        / nullif(count(ship_date - approval_date), 0) / 864, 0) / 100 AS approval_to_ship,
  round(sum(cast(cast(invoice_date - ship_date AS INTERVAL SECOND) AS DECIMAL(38,6)))
        / nullif(count(invoice_date - ship_date), 0) / 864, 0) / 100 AS ship_to_invoice,
  round(sum(cast(cast(invoice_date - order_date AS INTERVAL SECOND) AS DECIMAL(38,6)))
        / nullif(count(invoice_date - order_date), 0) / 864, 0) / 100 AS avg_total_cycle_days
FROM IDENTIFIER(:orders)
WHERE ship_date >= order_date;

-- name: cycle_time_by_region
SELECT region, count(*) AS orders,
       round(sum(cast(cast(invoice_date - order_date AS INTERVAL SECOND) AS DECIMAL(38,6)))
             / nullif(count(invoice_date - order_date), 0) / 864, 0) / 100 AS avg_cycle_days
FROM IDENTIFIER(:orders)
WHERE region IS NOT NULL AND ship_date >= order_date
GROUP BY region
ORDER BY avg_cycle_days DESC NULLS LAST, region;

-- name: revenue_by_category
SELECT lower(category) AS category, count(*) AS orders,
       cast(sum(amount) AS DECIMAL(38,2)) AS total_revenue
FROM IDENTIFIER(:orders)
WHERE amount > 0
GROUP BY lower(category)
ORDER BY total_revenue DESC, category;

-- name: quality_scorecard
SELECT count(*) AS total_rows,
       count_if(region IS NULL OR region = '') AS missing_region,
       count_if(amount <= 0) AS bad_amount,
       count_if(ship_date < order_date) AS bad_dates
FROM IDENTIFIER(:orders);
