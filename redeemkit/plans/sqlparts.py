"""Text fragments for the reference SQL statements of the jobs.

The statements restate in plain SQL (DuckDB dialect, over views named
after the input tables) what a job returns.  The tests run them in DuckDB
and compare the result with the Spark job, so each rule here is written
independently of the DataFrame code it checks.
"""

from __future__ import annotations

from datetime import date

CLASSIFIED = """SELECT *,
  CASE WHEN coupon_id IS NOT NULL AND purchase_date IS NOT NULL THEN 'redeemed'
       WHEN coupon_id IS NOT NULL THEN 'unredeemed'
       WHEN purchase_date IS NOT NULL THEN 'plain' END AS event_class,
  coalesce(purchase_date, received_date) AS anchor_date
FROM coupon_log"""

NUMBER = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')"


def rate(col: str) -> str:
    """Share of price paid for a raw discount text (exact half-up rounding)."""
    t = trimmed(col)
    x = f"CAST(CAST(split_part({t}, ':', 1) AS DECIMAL(20,6)) * 1000000 AS HUGEINT)"
    y = f"CAST(CAST(split_part({t}, ':', 2) AS DECIMAL(20,6)) * 1000000 AS HUGEINT)"
    return f"""(CASE WHEN {col} IS NULL THEN 0.91
  WHEN regexp_full_match({t}, '{NUMBER}:{NUMBER}') THEN
    CASE WHEN {x} = 0 THEN NULL
    ELSE sign({x} - {y}) * ((200 * abs({x} - {y}) + {x}) // (2 * {x})) / 100.0 END
  WHEN regexp_full_match({t}, '[+-]?{NUMBER}') THEN CAST({t} AS DOUBLE)
  END)"""


def d(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def pair_counts(cutoff: date, start: date | None = None, hi: date | None = None) -> str:
    """R, U, K, N per pair; counts of rows with R+U+N = 0 included."""
    where = "event_class IS NOT NULL"
    if start is not None:
        where += f" AND anchor_date >= {d(start)}"
    c = d(cutoff)
    return f"""SELECT user_id, merchant_id,
  count(*) FILTER (WHERE coupon_id IS NOT NULL AND received_date <= {c}) AS r,
  count(*) FILTER (WHERE event_class = 'redeemed' AND purchase_date <= {c}) AS u,
  count(*) FILTER (WHERE event_class = 'redeemed' AND purchase_date <= {c}
                   AND received_date IS NOT NULL AND purchase_date - received_date <= 15) AS k,
  count(*) FILTER (WHERE event_class = 'plain' AND purchase_date <= {c}) AS n
FROM ({CLASSIFIED}) c WHERE {where} GROUP BY user_id, merchant_id"""


PAIR_COLUMNS = """r AS f1, u AS f2, CASE WHEN r = 0 THEN 0.0 ELSE u / r END AS f3, k AS f4,
  CASE WHEN u = 0 THEN 0.0 ELSE k / u END AS f5, n AS f6,
  CAST(u + n > 0 AS INTEGER) AS f7, CAST(u + n > 1 AS INTEGER) AS f8"""

USER_COLUMNS = """r AS u1, u AS u2, CASE WHEN r = 0 THEN 0.0 ELSE u / r END AS u3, n AS u4,
  CASE WHEN n = 0 THEN 0.0 WHEN u = 0 THEN 100.0 ELSE least(n / u, 100.0) END AS u5,
  k AS u6, CASE WHEN u = 0 THEN 0.0 ELSE k / u END AS u7"""

MERCHANT_COLUMNS = """n AS m1, u AS m2, r AS m3, CASE WHEN r = 0 THEN 0.0 ELSE u / r END AS m4,
  CASE WHEN n + u = 0 THEN 0.0 ELSE u / (n + u) END AS m5"""

SUMS = ("CAST(sum(r) AS BIGINT) AS r, CAST(sum(u) AS BIGINT) AS u, "
        "CAST(sum(k) AS BIGINT) AS k, CAST(sum(n) AS BIGINT) AS n")


def feature_tables(cutoff: date, start: date | None = None) -> str:
    """CTEs p (pair counts), pf, uf and mf (pair, user and merchant features)."""
    return f"""p AS ({pair_counts(cutoff, start)}),
pf AS (SELECT user_id, merchant_id, {PAIR_COLUMNS} FROM p),
uf AS (SELECT user_id, {USER_COLUMNS} FROM (SELECT user_id, {SUMS} FROM p GROUP BY user_id)),
mf AS (SELECT merchant_id, {MERCHANT_COLUMNS}
       FROM (SELECT merchant_id, {SUMS} FROM p GROUP BY merchant_id))"""


FEATURE_SELECT = """coalesce(pf.f1, 0) AS f1, coalesce(pf.f2, 0) AS f2, coalesce(pf.f3, 0.0) AS f3,
  coalesce(pf.f4, 0) AS f4, coalesce(pf.f5, 0.0) AS f5, coalesce(pf.f6, 0) AS f6,
  CAST(coalesce(pf.f7, 0) AS INTEGER) AS f7, CAST(coalesce(pf.f8, 0) AS INTEGER) AS f8,
  CAST(coalesce(s.distance, 5) AS INTEGER) AS f9, {rate} AS f10,
  coalesce(uf.u1, 0) AS u1, coalesce(uf.u2, 0) AS u2, coalesce(uf.u3, 0.0) AS u3,
  coalesce(uf.u4, 0) AS u4, coalesce(uf.u5, 0.0) AS u5, coalesce(uf.u6, 0) AS u6,
  coalesce(uf.u7, 0.0) AS u7,
  coalesce(mf.m1, 0) AS m1, coalesce(mf.m2, 0) AS m2, coalesce(mf.m3, 0) AS m3,
  coalesce(mf.m4, 0.0) AS m4, coalesce(mf.m5, 0.0) AS m5"""

FEATURE_JOINS = """LEFT JOIN pf ON s.user_id = pf.user_id AND s.merchant_id = pf.merchant_id
LEFT JOIN uf ON s.user_id = uf.user_id
LEFT JOIN mf ON s.merchant_id = mf.merchant_id"""


def sample_condition(start, receipt_end, purchase_end) -> str:
    cond = (f"coalesce(CASE WHEN event_class = 'unredeemed' THEN received_date <= {d(receipt_end)} "
            f"ELSE purchase_date <= {d(purchase_end)} END, false)")
    if start is not None:
        cond += f" AND coalesce(anchor_date >= {d(start)}, false)"
    return f"event_class IS NOT NULL AND {cond}"


def labelled_set(window) -> str:
    return f"""WITH {feature_tables(window.cutoff, window.start)},
s AS (SELECT * FROM ({CLASSIFIED}) c
      WHERE {sample_condition(window.start, window.receipt_end, window.purchase_end)})
SELECT s.user_id, s.merchant_id, s.coupon_id, s.discount, s.distance, s.received_date,
  s.purchase_date, {FEATURE_SELECT.format(rate=rate('s.discount'))},
  CAST(CASE WHEN s.purchase_date >= {d(window.label_start)} THEN 1 ELSE 0 END AS INTEGER) AS label
FROM s {FEATURE_JOINS}"""


def scoring_set(window) -> str:
    return f"""WITH {feature_tables(window.cutoff, window.start)},
s AS (SELECT * FROM scoring_log)
SELECT s.user_id, s.merchant_id, s.coupon_id, s.discount, s.distance, s.received_date,
  {FEATURE_SELECT.format(rate=rate('s.discount'))}
FROM s {FEATURE_JOINS}"""


def warm_pairs(window) -> str:
    return f"""SELECT DISTINCT user_id, merchant_id FROM ({CLASSIFIED}) c
WHERE event_class IS NOT NULL AND anchor_date BETWEEN {d(window.start)} AND {d(window.cutoff)}"""


def auc_sql(source: str, keys: list[str]) -> str:
    """Rows, positives and AUC per group of ``source`` (columns keys, score,
    label), as the share of (positive, negative) pairs the positive wins,
    ties counting one half.  Rows with a null score are left out."""
    k = ", ".join(keys)
    join = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    a_keys = ", ".join(f"a.{c}" for c in keys)
    g_keys = ", ".join(f"g.{c}" for c in keys)
    return f"""WITH t AS (SELECT {k}, score, count(*) AS n,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM ({source}) src WHERE score IS NOT NULL GROUP BY {k}, score),
g AS (SELECT {k}, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
    sum(neg) AS negatives FROM t GROUP BY {k}),
w AS (SELECT {a_keys}, sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0
    WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM t a JOIN t b ON {join} GROUP BY {a_keys})
SELECT {g_keys}, g.rows, g.positives,
  CASE WHEN g.positives > 0 AND g.negatives > 0
       THEN w.wins / (g.positives * g.negatives) END AS auc
FROM g JOIN w USING ({k})"""
