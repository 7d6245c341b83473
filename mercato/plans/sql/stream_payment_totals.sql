-- Payment totals per clean order id of the payment rows.
SELECT order_id, CAST(sum(value) AS DECIMAL(38,2)) AS total_paid, count(*) AS payment_count, max(inst) AS max_installments,
       CAST(coalesce(sum(value) FILTER (WHERE ptype = 'credit_card'), 0) AS DECIMAL(38,2)) AS paid_credit_card,
       CAST(coalesce(sum(value) FILTER (WHERE ptype = 'boleto'), 0) AS DECIMAL(38,2)) AS paid_boleto,
       CAST(coalesce(sum(value) FILTER (WHERE ptype = 'voucher'), 0) AS DECIMAL(38,2)) AS paid_voucher,
       CAST(coalesce(sum(value) FILTER (WHERE ptype = 'debit_card'), 0) AS DECIMAL(38,2)) AS paid_debit_card
FROM pay_typed WHERE order_id IS NOT NULL GROUP BY order_id
