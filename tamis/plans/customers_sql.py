"""DuckDB SQL stating what the jobs on customers through time return."""

from __future__ import annotations

from tamis.plans.retail_sql import on_lines

MATCHED_RETURNS_SQL = on_lines("""
SELECT r.InvoiceNo, r.StockCode, r.CustomerID, r.InvoiceDate AS returned_at,
  r.QuantityRaw AS Quantity, arg_min(s.InvoiceNo, (-epoch(s.InvoiceDate), s.InvoiceNo)) AS sale_invoice,
  max(s.InvoiceDate) AS sold_at
FROM (SELECT DISTINCT InvoiceNo, StockCode, CustomerID, InvoiceDate, QuantityRaw FROM lines
      WHERE QuantityRaw < 0 AND InvoiceNo ILIKE 'c%' AND InvoiceDate IS NOT NULL
        AND CustomerID IS NOT NULL) AS r
LEFT JOIN lines AS s ON s.QuantityRaw >= -r.QuantityRaw AND s.CustomerID = r.CustomerID
  AND s.StockCode = r.StockCode AND s.InvoiceDate <= r.InvoiceDate
GROUP BY ALL""")

COHORT_RETENTION_SQL = on_lines("""
, months AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM lines
  WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND InvoiceNo NOT ILIKE 'c%'),
won AS (SELECT CustomerID, min(month) AS cohort FROM months GROUP BY ALL)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
  count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN won USING (CustomerID)
JOIN (SELECT cohort, count(*) AS cohort_size FROM won GROUP BY ALL) USING (cohort)
GROUP BY cohort, month, cohort_size""")
