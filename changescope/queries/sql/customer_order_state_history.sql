WITH days AS (
    SELECT o_custkey, o_orderdate::DATE AS ordered_on, o_orderstatus, o_orderpriority FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY o_custkey, o_orderdate::DATE)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY ordered_on)
            - row_number() OVER (PARTITION BY o_custkey, o_orderstatus, o_orderpriority ORDER BY ordered_on) AS island
    FROM days
)
SELECT o_custkey, row_number() OVER w AS state_sequence, min(ordered_on) AS valid_from,
       lead(min(ordered_on)) OVER w - 1 AS valid_to, max(ordered_on) AS last_observed_date,
       count(*) AS days_observed_in_state, o_orderstatus, o_orderpriority
FROM islands
GROUP BY o_custkey, o_orderstatus, o_orderpriority, island
WINDOW w AS (PARTITION BY o_custkey ORDER BY min(ordered_on))
