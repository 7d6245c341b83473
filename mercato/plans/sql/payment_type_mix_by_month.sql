-- Amount, orders and share per payment type and month.
, o AS (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
           paid_credit_card, paid_boleto, paid_voucher, paid_debit_card
    FROM fact_orders WHERE purchase_date IS NOT NULL
), long AS (
    SELECT year, month, 'credit_card' AS payment_type, paid_credit_card AS v FROM o
    UNION ALL SELECT year, month, 'boleto', paid_boleto FROM o
    UNION ALL SELECT year, month, 'voucher', paid_voucher FROM o
    UNION ALL SELECT year, month, 'debit_card', paid_debit_card FROM o
), agg AS (
    SELECT year, month, payment_type, CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS amount,
           count(*) FILTER (WHERE v > 0) AS orders
    FROM long GROUP BY 1, 2, 3
), t AS (
    SELECT *, CAST(amount * 100 AS HUGEINT) AS pc, CAST(sum(amount) OVER (PARTITION BY year, month) * 100 AS HUGEINT) AS wc FROM agg
)
SELECT year, month, payment_type, amount, orders,
       CASE WHEN wc <> 0 THEN try_cast(sign(pc) * sign(wc) * ((20000 * abs(pc) + abs(wc)) // (2 * abs(wc))) * 0.01 AS DECIMAL(5,2)) END AS share_pct
FROM t
