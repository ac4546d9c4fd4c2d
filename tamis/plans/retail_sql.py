"""DuckDB SQL stating what the online-retail queries return, over the raw ``invoice_lines``."""

from __future__ import annotations

from tamis.plans.aviation_sql import DEC_TEXT, timestamp_of

_DATE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})"


def _part(i: int) -> str:
    return f"TRY_CAST(regexp_extract(InvoiceDate, '^{_DATE}$', {i}) AS INTEGER)"


_DOTTED = "replace(UnitPrice, ',', '.')"
CLEANED_LINES_CTE = (
    "cleaned AS (SELECT InvoiceNo, StockCode, Description, "
    "CASE WHEN Quantity >= 0 THEN Quantity ELSE 0 END AS Quantity, Quantity AS QuantityRaw, "
    f"CASE WHEN regexp_full_match(InvoiceDate, '{_DATE}') THEN "
    f"{timestamp_of(_part(3), _part(2), _part(1), _part(4), _part(5))} END AS InvoiceDate, "
    f"CASE WHEN regexp_full_match({_DOTTED}, '{DEC_TEXT}') "
    f"THEN TRY_CAST({_DOTTED} AS DECIMAL(18,4)) END AS UnitPrice, "
    "CustomerID, Country FROM invoice_lines), "
    "lines AS (SELECT *, CAST(Quantity * UnitPrice AS DECIMAL(29,4)) AS TotalPrice FROM cleaned)"
)


def on_lines(select: str) -> str:
    return f"WITH {CLEANED_LINES_CTE} {select}"


_MONTH = "CAST(month(InvoiceDate) AS INTEGER)"
_HOUR = "CAST(hour(InvoiceDate) AS INTEGER)"

CLEANED_INVOICE_LINES_SQL = on_lines(
    "SELECT InvoiceNo, StockCode, Description, Quantity, QuantityRaw, InvoiceDate, UnitPrice, "
    "CustomerID, Country, TotalPrice FROM lines")
GIFT_REVENUE_SQL = on_lines(
    "SELECT CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS gift_revenue FROM lines "
    "WHERE starts_with(StockCode, 'gift_0001')")
GIFT_REVENUE_BY_MONTH_SQL = on_lines(
    f"SELECT {_MONTH} AS month, CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS gift_revenue "
    f"FROM lines WHERE starts_with(StockCode, 'gift_0001') GROUP BY {_MONTH}")
SAMPLE_REVENUE_SQL = on_lines(
    "SELECT CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS samples_revenue FROM lines "
    "WHERE StockCode = 'S'")
TOP_PRODUCT_SQL = on_lines(
    "SELECT Description, CAST(sum(Quantity) AS BIGINT) AS Quantity FROM lines "
    "GROUP BY Description ORDER BY Quantity DESC, Description ASC NULLS LAST LIMIT 1")
TOP_PRODUCT_BY_MONTH_SQL = on_lines(
    f"SELECT month, Description, Quantity FROM (SELECT {_MONTH} AS month, Description, "
    "CAST(sum(Quantity) AS BIGINT) AS Quantity, row_number() OVER (PARTITION BY "
    f"{_MONTH} ORDER BY sum(Quantity) DESC, Description ASC NULLS LAST) AS rn "
    f"FROM lines GROUP BY {_MONTH}, Description) WHERE rn = 1")
TOP_HOUR_SQL = on_lines(
    f"SELECT {_HOUR} AS hour, CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS revenue "
    f"FROM lines GROUP BY {_HOUR} ORDER BY revenue DESC NULLS LAST, hour ASC NULLS LAST LIMIT 1")
TOP_MONTH_SQL = on_lines(
    f"SELECT {_MONTH} AS month, CAST(round(sum(TotalPrice), 2) AS DECIMAL(38,2)) AS revenue "
    f"FROM lines GROUP BY {_MONTH} "
    "ORDER BY revenue DESC NULLS LAST, month ASC NULLS LAST LIMIT 1")
TOP_CODE_BY_MONTH_SQL = on_lines(
    f"SELECT month, StockCode, revenue FROM (SELECT {_MONTH} AS month, StockCode, "
    "CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS revenue, row_number() OVER (PARTITION BY "
    f"{_MONTH} ORDER BY sum(TotalPrice) DESC NULLS LAST, StockCode ASC NULLS LAST) AS rn "
    f"FROM lines GROUP BY {_MONTH}, StockCode) WHERE rn = 1")
LINES_BY_COUNTRY_SQL = on_lines(
    "SELECT Country, count(TotalPrice) AS lines FROM lines GROUP BY Country "
    "ORDER BY lines DESC, Country ASC")
RETURNS_BY_COUNTRY_SQL = on_lines(
    "SELECT Country, count(TotalPrice) AS lines FROM lines WHERE starts_with(StockCode, 'M') "
    "AND StockCode <> 'PADS' AND QuantityRaw < 0 GROUP BY Country "
    "ORDER BY lines DESC, Country ASC")
INVOICE_MAX_PRICE_SQL = on_lines(
    "SELECT InvoiceNo, max(UnitPrice) AS max_unit_price FROM lines GROUP BY InvoiceNo "
    "ORDER BY max_unit_price DESC NULLS LAST, InvoiceNo")
INVOICE_LINES_SQL = on_lines(
    "SELECT InvoiceNo, count(UnitPrice) AS lines FROM lines GROUP BY InvoiceNo "
    "ORDER BY lines DESC, InvoiceNo")
CUSTOMER_LINES_SQL = on_lines(
    "SELECT CustomerID, count(UnitPrice) AS lines FROM lines WHERE CustomerID IS NOT NULL "
    "GROUP BY CustomerID ORDER BY lines DESC, CustomerID")
COUNTRY_REVENUE_BY_MONTH_SQL = on_lines(
    f"SELECT Country, {_MONTH} AS month, CAST(sum(TotalPrice) AS DECIMAL(38,4)) AS revenue "
    f"FROM lines GROUP BY Country, {_MONTH}")
BOUGHT_TOGETHER_SQL = (
    "WITH items AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE Quantity > 0), "
    "n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items), "
    "held AS (SELECT StockCode, count(*) AS c FROM items GROUP BY StockCode) "
    "SELECT code_a, code_b, baskets, baskets * n::DOUBLE / (a.c::DOUBLE * b.c) AS lift FROM "
    "(SELECT x.StockCode AS code_a, y.StockCode AS code_b, count(*) AS baskets FROM items x "
    "JOIN items y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY 1, 2) p, n, "
    "held a, held b WHERE a.StockCode = code_a AND b.StockCode = code_b AND 100 * baskets >= n")


def _score(order: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order}) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_SCORES_SQL = (
    f"WITH {CLEANED_LINES_CTE}, sold AS (SELECT * FROM lines WHERE CustomerID IS NOT NULL "
    "AND coalesce(upper(InvoiceNo[1]) <> 'C', true)), "
    "customers AS (SELECT CustomerID, CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), "
    "(SELECT CAST(max(InvoiceDate) AS DATE) FROM sold)) AS INTEGER) AS recency_days, "
    "count(DISTINCT InvoiceNo) AS frequency, "
    "CAST(coalesce(sum(TotalPrice), 0) AS DECIMAL(38,4)) AS monetary FROM sold GROUP BY CustomerID) "
    f"SELECT *, {_score('recency_days DESC NULLS FIRST')} AS r_score, "
    f"{_score('frequency')} AS f_score, {_score('monetary')} AS m_score FROM customers")
