"""Check SQL (DuckDB dialect) for the dashboard jobs at their default clock.

Each constant states what the job of the same topic returns, over the stored
tables registered as views under their own names, with the session time zone
set to UTC. They restate the rules plainly (dedup over all history, then the
time filter) and serve as independent checks of the Spark plans.
"""

from txnlake.operators.clean import TRANSACTIONS_CLEAN_SQL

_CLEAN = f"WITH clean AS ({TRANSACTIONS_CLEAN_SQL})"

# Bounds at the default reporting instant 2025-03-10 00:00:00 UTC.
_LAST_HOUR = "ingested_at >= TIMESTAMPTZ '2025-03-09 23:00:00+00'"
_LAST_DAY = "txn_ts_utc >= TIMESTAMP '2025-03-09 00:00:00'"

_KPI_MEASURES = """
  count(*) AS txn_count{s},
  sum(amount_usd) AS amount_total_usd{s},
  sum(amount_net_usd) AS amount_net_usd{s},
  CAST(sum(amount_usd) AS DOUBLE) / nullif(count(amount_usd), 0) AS avg_ticket_usd{s},
  sum(is_approved_int) AS approved_txns{s},
  sum(is_declined_int) AS declined_txns{s},
  sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) AS refunds_cnt{s},
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) / count(*) END AS refund_rate{s},
  CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(is_declined_int) / count(*) END AS decline_rate{s}
"""

SILVER_ROWS_SQL = f"{_CLEAN} SELECT * FROM clean"

KPIS_LAST_HOUR_SQL = f"""{_CLEAN}
SELECT {_KPI_MEASURES.format(s='_60m')},
  min(ingested_at) AS window_start_utc, max(ingested_at) AS window_end_utc
FROM clean WHERE {_LAST_HOUR}"""

REVENUE_PER_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE {_LAST_DAY} GROUP BY txn_minute ORDER BY txn_minute"""

MERCHANT_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT merchant, txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE {_LAST_DAY} GROUP BY merchant, txn_minute"""

REGION_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT region, txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE {_LAST_DAY} GROUP BY region, txn_minute"""

PAYMENT_METHOD_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT payment_method, txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE {_LAST_DAY} GROUP BY payment_method, txn_minute"""

STATUS_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT status, txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE {_LAST_DAY} GROUP BY status, txn_minute"""

DECLINE_RATE_PER_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT txn_minute, count(*) AS txn_count,
  sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END) AS declined,
  sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END) / count(*) AS decline_rate
FROM clean WHERE {_LAST_DAY} GROUP BY txn_minute ORDER BY txn_minute"""

_TOP_MERCHANTS = """
SELECT CAST(row_number() OVER (ORDER BY amount_net_usd DESC NULLS LAST, merchant ASC NULLS LAST) AS INTEGER) AS rank,
  merchant, amount_net_usd, txn_count
FROM (SELECT merchant, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
      FROM clean WHERE {bound} GROUP BY merchant) AS per_merchant
ORDER BY rank LIMIT 10"""

TOP_MERCHANTS_LAST_DAY_SQL = _CLEAN + _TOP_MERCHANTS.format(bound=_LAST_DAY)
TOP_MERCHANTS_LAST_HOUR_SQL = _CLEAN + _TOP_MERCHANTS.format(bound=_LAST_HOUR)

_MIX = """
SELECT {dim}, count(*) AS txn_count, sum(amount_net_usd) AS amount_net_usd,
  count(*) / (SELECT count(*) FROM clean WHERE {bound}) AS txn_share
FROM clean WHERE {bound} GROUP BY {dim}"""

CHANNEL_MIX_SQL = _CLEAN + _MIX.format(dim="payment_method", bound="TRUE")
STATUS_BREAKDOWN_SQL = _CLEAN + _MIX.format(dim="status", bound="TRUE")
CHANNEL_MIX_LAST_DAY_SQL = _CLEAN + _MIX.format(dim="payment_method", bound=_LAST_DAY)
STATUS_BREAKDOWN_LAST_HOUR_SQL = _CLEAN + _MIX.format(dim="status", bound=_LAST_HOUR)

MERCHANT_KPIS_LAST_HOUR_SQL = f"""{_CLEAN}
SELECT merchant, {_KPI_MEASURES.format(s='')} FROM clean WHERE {_LAST_HOUR} GROUP BY merchant"""

REGION_KPIS_LAST_HOUR_SQL = f"""{_CLEAN}
SELECT region, {_KPI_MEASURES.format(s='')} FROM clean WHERE {_LAST_HOUR} GROUP BY region"""

PAYMENT_METHOD_KPIS_LAST_HOUR_SQL = f"""{_CLEAN}
SELECT payment_method, {_KPI_MEASURES.format(s='')} FROM clean WHERE {_LAST_HOUR} GROUP BY payment_method"""

REFUND_RATE_PER_MINUTE_LAST_DAY_SQL = f"""{_CLEAN}
SELECT txn_minute, count(*) AS txn_count,
  sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) AS refunds_cnt,
  sum(CASE WHEN status = 'REFUNDED' THEN amount_net_usd END) AS refunded_net_usd,
  sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) / count(*) AS refund_rate
FROM clean WHERE {_LAST_DAY} GROUP BY txn_minute ORDER BY txn_minute"""

CURRENCY_MIX_SQL = f"""{_CLEAN}
SELECT currency, count(*) AS txn_count, sum(amount_usd) AS amount_usd, sum(amount_net_usd) AS amount_net_usd
FROM clean GROUP BY currency"""

CUSTOMER_ACTIVITY_LAST_DAY_SQL = f"""{_CLEAN}
SELECT customer_id, count(*) AS txn_count, sum(amount_net_usd) AS amount_net_usd,
  sum(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END) AS declined,
  min(txn_ts_utc) AS first_txn_ts, max(txn_ts_utc) AS last_txn_ts
FROM clean WHERE {_LAST_DAY} GROUP BY customer_id"""

DAILY_MERCHANT_REVENUE_SQL = f"""{_CLEAN}
SELECT txn_date, merchant, sum(amount_usd) AS amount_usd, sum(amount_net_usd) AS amount_net_usd,
  count(*) AS txn_count, sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) AS refunds_cnt
FROM clean WHERE txn_ts_utc IS NOT NULL GROUP BY txn_date, merchant"""

NEWEST_REVENUE_MINUTES_SQL = f"""{_CLEAN}
SELECT txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE {_LAST_DAY} GROUP BY txn_minute ORDER BY txn_minute DESC LIMIT 10"""

REVENUE_PER_MINUTE_ALL_SQL = f"""{_CLEAN}
SELECT txn_minute, sum(amount_net_usd) AS amount_net_usd, count(*) AS txn_count
FROM clean WHERE txn_ts_utc IS NOT NULL GROUP BY txn_minute ORDER BY txn_minute"""

ROLLING_KPIS_PER_MINUTE_SQL = f"""{_CLEAN},
minutes AS (SELECT DISTINCT to_timestamp(floor(epoch(ingested_at) / 60) * 60) AS m FROM clean)
SELECT m AS minute_bucket, count(*) AS txn_count_60m, sum(c.amount_net_usd) AS amount_net_usd_60m,
  sum(CASE WHEN c.status = 'DECLINED' THEN 1 ELSE 0 END) AS declined_txns_60m,
  sum(CASE WHEN c.status = 'DECLINED' THEN 1 ELSE 0 END) / count(*) AS decline_rate_60m
FROM minutes JOIN clean AS c
  ON c.ingested_at >= m + INTERVAL 1 MINUTE - INTERVAL 60 MINUTE AND c.ingested_at < m + INTERVAL 1 MINUTE
GROUP BY m"""

# The card as known at 2025-03-09 12:00:00 UTC: dedup over rows loaded by then.
KPIS_AS_KNOWN_AT_SQL = (
    "WITH clean AS ("
    + TRANSACTIONS_CLEAN_SQL.replace(
        "FROM transactions_raw",
        "FROM (SELECT * FROM transactions_raw WHERE ingested_at <= TIMESTAMPTZ '2025-03-09 12:00:00+00') AS known",
    )
    + f""")
SELECT {_KPI_MEASURES.format(s='_60m')},
  min(ingested_at) AS window_start_utc, max(ingested_at) AS window_end_utc
FROM clean WHERE ingested_at >= TIMESTAMPTZ '2025-03-09 11:00:00+00'"""
)
