-- Usage cells (customer, meter, UTC month of occurrence) with no valid plan version of their
-- meter starting on or before the month's first day.
WITH validity AS (
  WITH prices AS (
    SELECT *,
      list_transform(coalesce(tiers, []), lambda t: t.up_to) AS ups,
      list_transform(coalesce(tiers, []), lambda t: t.unit_price) AS tier_prices
    FROM price_plans
  ), checked AS (
    SELECT plan_id, model, unit_price, tiers, min_commit_cents, ups, tier_prices,
      list_transform(ups, lambda u: u IS NOT NULL
          AND regexp_full_match(u, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND length(ltrim(split_part(u, '.', 1), '0')) <= 14
          AND length(rtrim(split_part(u, '.', 2), '0')) <= 6) AS up_ok,
      list_transform(tier_prices, lambda p: p IS NOT NULL
          AND regexp_full_match(p, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND length(ltrim(split_part(p, '.', 1), '0')) <= 14
          AND length(rtrim(split_part(p, '.', 2), '0')) <= 6) AS price_ok,
      unit_price IS NOT NULL
          AND regexp_full_match(unit_price, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND length(ltrim(split_part(unit_price, '.', 1), '0')) <= 14
          AND length(rtrim(split_part(unit_price, '.', 2), '0')) <= 6 AS flat_ok
    FROM prices
  )
  SELECT plan_id,
    coalesce(
      min_commit_cents >= 0 AND (
        (model = 'flat' AND flat_ok AND tiers IS NULL)
        OR (model = 'graduated' AND unit_price IS NULL AND len(ups) > 0
            AND list_bool_and(price_ok)
            AND ups[len(ups)] IS NULL
            AND (len(ups) = 1 OR (
                 list_bool_and(up_ok[1:len(ups) - 1])
                 AND list_bool_and(list_transform(ups[1:len(ups) - 1], lambda u: TRY_CAST(u AS DECIMAL(38,10)) > 0))
                 AND coalesce(list_bool_and(list_transform(range(1, len(ups) - 1),
                     lambda i: CAST(ups[i + 1] AS DECIMAL(38,10)) > CAST(ups[i] AS DECIMAL(38,10)))), true)
            ))
        )
      ),
      false) AS valid
  FROM checked
), catalogue AS (
  SELECT p.meter, p.effective_from FROM price_plans p JOIN validity v USING (plan_id) WHERE v.valid
), cells AS (
  SELECT customer_id, meter, strftime(occurred_at, '%Y-%m') AS month,
         CAST(sum(quantity) AS DECIMAL(30,6)) AS quantity, count(*) AS events
  FROM usage_events GROUP BY 1, 2, 3
)
SELECT c.* FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM catalogue k WHERE k.meter = c.meter AND k.effective_from <= CAST(c.month || '-01' AS DATE))
