-- The weight of every expert for every saved invoice, mixture and temperature.
WITH gates AS (
    SELECT *,
        least(greatest(gate_fast, 1e-6), 1 - 1e-6) AS p,
        unnest([1.0, 0.8, 0.6, 0.5]) AS temperature
    FROM clearing_holdout
),
experts AS (
    SELECT
        sales_order_id,
        invoice_num,
        temperature,
        unnest(['two_stage', 'two_stage', 'three_regime', 'three_regime', 'three_regime'])
            AS mixture,
        unnest(['fast', 'regular', 'fast', 'medium', 'long']) AS regime,
        unnest([p, 1 - p, p_fast, p_medium, p_long]) AS probability,
        unnest([expert_fast, expert_regular, expert_fast, expert_medium, expert_long]) AS predicted
    FROM gates
),
sharpened AS (
    SELECT *, pow(greatest(probability, 1e-8), 1 / temperature::DOUBLE) AS sharp FROM experts
)
SELECT *,
    sharp / sum(sharp) OVER (PARTITION BY sales_order_id, invoice_num, mixture, temperature)
        AS weight
FROM sharpened
