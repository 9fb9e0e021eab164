"""DuckDB SQL that states what each job returns, for checking the jobs against.

Each constant is a complete query over the input tables registered as views under
their own names (products, order_snapshots, promotions, daily_pay_counts,
training_csv_lines, models). Shared steps are written once as CTE fragments. The
latest-order step is stated as an aggregate joined back to the orders, independently
of how the jobs plan it.
"""

from __future__ import annotations

import datetime as dt

# A plain decimal number, as accepted for vendor scores and training fields.
DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
AS_OF = "TIMESTAMP '2025-08-01 00:00:00'"
CUTOFF = "TIMESTAMP '2025-06-01 00:00:00'"
FEATURES = ["initial_price", "inventory_rate", "product_score", "shop_score", "active_time_left",
            "product_cost"]
TRAINING = FEATURES + ["target_price"]
SHOP = f"CASE WHEN regexp_full_match(trim(vendor_score), '{DEC}') THEN CAST(trim(vendor_score) AS DOUBLE) END"


def _latest(src: str = "order_snapshots") -> str:
    return f"""
latest_time AS (SELECT product_id, max(order_time) AS t FROM {src}
                WHERE order_time IS NOT NULL GROUP BY product_id),
latest_all AS (SELECT DISTINCT o.order_id, o.product_id, o.order_time, o.inventory_rate,
                      o.product_score, o.vendor_score, o.effect_time_left
               FROM {src} o JOIN latest_time l ON o.product_id = l.product_id AND o.order_time = l.t),
latest AS (SELECT * FROM latest_all WHERE effect_time_left >= 0)"""


TOP = """
taken AS (SELECT * FROM latest ORDER BY order_time DESC, product_id LIMIT 1000),
cand AS (SELECT DISTINCT product_id FROM taken)"""

ACTIVE = f"""
active AS (SELECT * FROM promotions WHERE effect_time <= {AS_OF} AND {AS_OF} <= expire_time)"""


def _features(bands: str = "promotions") -> str:
    return f"""
f_p AS (SELECT product_id, initial_price, cost_price FROM products
        WHERE product_id IN (SELECT product_id FROM cand)),
f_o AS (SELECT product_id, order_id,
               CASE WHEN isnan(inventory_rate) THEN NULL ELSE inventory_rate END AS inventory_rate,
               product_score / 5e0 AS product_score, {SHOP} / 5e0 AS shop_score,
               effect_time_left AS active_time_left
        FROM latest WHERE product_id IN (SELECT product_id FROM cand)),
f_b AS (SELECT promotion_id, product_id, highest_price, lowest_price FROM {bands}
        WHERE product_id IN (SELECT product_id FROM cand)),
features AS (SELECT f_p.product_id, f_o.order_id, f_b.promotion_id, f_p.initial_price,
                    f_o.inventory_rate, f_o.product_score, f_o.shop_score, f_o.active_time_left,
                    f_p.cost_price AS product_cost, f_b.highest_price, f_b.lowest_price,
                    0e0 AS target_price
             FROM f_p LEFT JOIN f_o ON f_p.product_id = f_o.product_id
                      LEFT JOIN f_b ON f_p.product_id = f_b.product_id)"""


MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in FEATURES)


def _network(rows: str, model: str) -> str:
    """Score ``rows`` (with the six inputs) by the model rows of relation ``model``.

    ``model`` must hold one row per ``model_key`` and ``rows`` a ``model_key`` column;
    the result adds ``out`` (standardized) and ``prediction`` (a price).
    """
    x = ", ".join(FEATURES)
    return f"""
n_in AS (SELECT r.*, [{x}] AS x, m.feature_mean AS fm, m.feature_std AS fs, m.layers AS ly,
                m.label_mean AS lm, m.label_std AS ls
         FROM {rows} r LEFT JOIN {model} m ON r.model_key = m.model_key),
n_z AS (SELECT *, list_transform(generate_series(1, 6), lambda i:
                 CASE WHEN fs[i] = 0 THEN 0e0 ELSE (x[i] - fm[i]) / fs[i] END) AS h0 FROM n_in),
n_1 AS (SELECT *, list_transform(generate_series(1, 10), lambda j: greatest(0e0,
                 list_reduce(generate_series(1, 6), lambda acc, i: acc + h0[i] * ly[1].weights[i][j],
                             ly[1].bias[j]))) AS h1 FROM n_z),
n_2 AS (SELECT *, list_transform(generate_series(1, 10), lambda j: greatest(0e0,
                 list_reduce(generate_series(1, 10), lambda acc, i: acc + h1[i] * ly[2].weights[i][j],
                             ly[2].bias[j]))) AS h2 FROM n_1),
scored AS (SELECT * EXCLUDE (x, fm, fs, ly, lm, ls, h0, h1, h2, o),
                  o AS out, o * ls + lm AS prediction
           FROM (SELECT *, CASE WHEN ({MISSING}) OR ly IS NULL THEN NULL ELSE
                   list_reduce(generate_series(1, 10), lambda acc, i: acc + h2[i] * ly[3].weights[i][1],
                               ly[3].bias[1]) END AS o FROM n_2))"""


def _current(key: str = "0000") -> str:
    return f"""
model AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY version DESC) AS rn
                         FROM models WHERE model_key = '{key}') WHERE rn = 1)"""


PRICE = """
clamped AS (SELECT *, CASE WHEN prediction > 1000e0 THEN 1000e0 WHEN prediction < 0e0 THEN 0e0
                           ELSE prediction END AS clamped FROM scored),
bounded AS (SELECT *, CASE WHEN highest_price IS NOT NULL AND clamped > highest_price THEN highest_price
                           WHEN lowest_price IS NOT NULL AND clamped < lowest_price THEN lowest_price
                           ELSE round_even(clamped, 0) END AS price FROM clamped),
prices AS (SELECT product_id, min(price) AS new_price FROM bounded WHERE price IS NOT NULL
           GROUP BY product_id)"""


def _priced(cand_ctes: str, bands: str = "promotions", src: str = "order_snapshots",
            feature_rows: str | None = None) -> str:
    feats = feature_rows or _features(bands)
    return f"""WITH {_latest(src)},{cand_ctes},{feats},{_current()},
keyed AS (SELECT *, '0000' AS model_key FROM features),{_network('keyed', 'model')},{PRICE}"""


RECENT = _priced(TOP)
REPORT = "SELECT p.product_id, q.current_price AS old_price, p.new_price FROM prices p JOIN products q USING (product_id)"

LAST_ORDER_TIME = """
SELECT product_id, max(order_time) AS last_order_time FROM order_snapshots
WHERE order_time IS NOT NULL GROUP BY product_id"""

LATEST_ORDER_SNAPSHOT = f"WITH {_latest()} SELECT * FROM latest"

TOP_RECENT_PRODUCTS = f"""WITH {_latest()},{TOP}
SELECT product_id, max(order_time) AS order_time, count(*) AS slots FROM taken GROUP BY product_id"""

ORDER_COUNTS = """
SELECT product_id, count(DISTINCT CASE WHEN order_time IS NOT NULL THEN order_id END) AS order_count
FROM order_snapshots GROUP BY product_id"""

TOP_ORDERED_PRODUCTS = f"SELECT * FROM ({ORDER_COUNTS}) ORDER BY order_count DESC, product_id LIMIT 1000"

ACTIVE_PROMOTIONS = f"WITH {ACTIVE} SELECT * FROM active"

UNEXPIRED_PROMOTIONS = f"SELECT * FROM promotions WHERE expire_time >= {AS_OF}"

VENDOR_PROMOTED_PRODUCTS = f"""WITH {ACTIVE}
SELECT product_id, user_id FROM products
WHERE user_id = 1 AND product_id IN (SELECT product_id FROM active)"""

PROMOTION_PROGRESS = f"""
SELECT promotion_id, product_id,
       CAST(epoch_us({AS_OF}) - epoch_us(effect_time) AS DOUBLE)
       / NULLIF(CAST(epoch_us(expire_time) - epoch_us(effect_time) AS DOUBLE), 0) AS elapsed_fraction
FROM promotions"""

OVERLAPPING_PROMOTIONS = """
WITH v AS (SELECT * FROM promotions WHERE effect_time IS NOT NULL AND expire_time IS NOT NULL
           AND effect_time <= expire_time)
SELECT a.product_id, a.promotion_id AS promotion_id_a, b.promotion_id AS promotion_id_b,
       greatest(a.effect_time, b.effect_time) AS overlap_start,
       least(a.expire_time, b.expire_time) AS overlap_end
FROM v a JOIN v b ON a.product_id = b.product_id AND a.promotion_id < b.promotion_id
 AND a.effect_time <= b.expire_time AND b.effect_time <= a.expire_time"""

PRICE_BANDS_FOR_IDS = f"""WITH {_latest()},{TOP}
SELECT promotion_id, product_id, highest_price, lowest_price FROM promotions
WHERE product_id IN (SELECT product_id FROM cand)"""

CANDIDATE_PRODUCT_PRICES = f"""WITH {_latest()},{TOP}
SELECT product_id, initial_price, cost_price AS product_cost FROM products
WHERE product_id IN (SELECT product_id FROM cand)"""

FEATURES_LATEST = f"WITH {_latest()},{TOP},{_features()} SELECT * FROM features"

CANDIDATE_FEATURES_ACTIVE_BANDS = f"WITH {_latest()},{TOP},{ACTIVE},{_features('active')} SELECT * FROM features"

MODEL_FEATURE_VECTORS = f"""WITH {_latest()},{TOP},{_features()}
SELECT product_id, order_id, promotion_id, [{', '.join(FEATURES)}] AS features,
       highest_price, lowest_price FROM features"""

ORDERS_WITH_PRODUCTS = """
SELECT o.order_id, o.product_id, o.order_time, o.inventory_rate, o.product_score, o.vendor_score,
       o.effect_time_left, p.user_id, p.initial_price, p.cost_price
FROM (SELECT DISTINCT * FROM order_snapshots) o LEFT JOIN products p USING (product_id)"""

AVG_FEATURES = f"""
counts AS ({ORDER_COUNTS}),
top AS (SELECT * FROM counts ORDER BY order_count DESC, product_id LIMIT 1000),
ids AS (SELECT product_id FROM top WHERE product_id IN (SELECT product_id FROM products)
        AND product_id IN (SELECT product_id FROM promotions WHERE expire_time >= {AS_OF})),
owp AS ({ORDERS_WITH_PRODUCTS}),
averages AS (SELECT product_id, any_value(initial_price) AS initial_price,
                    avg(CASE WHEN isnan(inventory_rate) THEN NULL ELSE inventory_rate END) AS inventory_rate,
                    avg(CASE WHEN isnan(product_score) THEN NULL ELSE product_score END) AS product_score,
                    avg({SHOP}) AS shop_score, any_value(cost_price) AS product_cost
             FROM owp WHERE product_id IN (SELECT product_id FROM ids) GROUP BY product_id)"""

AVG_PRODUCT_FEATURES = f"WITH {AVG_FEATURES} SELECT * FROM averages"

FEATURES_AVERAGED_ROWS = f"""
{AVG_FEATURES},{ACTIVE},
features AS (SELECT a.product_id, p.promotion_id, a.initial_price, a.inventory_rate, a.product_score,
                    a.shop_score,
                    CAST(epoch_us({AS_OF}) - epoch_us(p.effect_time) AS DOUBLE)
                    / NULLIF(CAST(epoch_us(p.expire_time) - epoch_us(p.effect_time) AS DOUBLE), 0)
                    AS active_time_left,
                    a.product_cost, p.highest_price, p.lowest_price, 0e0 AS target_price
             FROM averages a LEFT JOIN active p USING (product_id))"""

FEATURES_AVERAGED = f"WITH {FEATURES_AVERAGED_ROWS} SELECT * FROM features"

SCORE_PRICES = f"{RECENT} SELECT product_id, order_id, promotion_id, prediction FROM scored"
CLAMP_PREDICTION = f"{RECENT} SELECT product_id, order_id, promotion_id, clamped FROM clamped"
BOUND_PRICE = f"{RECENT} SELECT product_id, order_id, promotion_id, price FROM bounded"
ONE_PRICE_PER_PRODUCT = f"{RECENT} SELECT * FROM prices"
BAND_OUTCOME_COUNTS = f"""{RECENT}
SELECT outcome, count(*) AS rows, count(DISTINCT product_id) AS products FROM (
  SELECT product_id, CASE WHEN clamped IS NULL THEN 'no_prediction'
                          WHEN highest_price IS NULL AND lowest_price IS NULL THEN 'no_band'
                          WHEN highest_price IS NOT NULL AND clamped > highest_price THEN 'above'
                          WHEN lowest_price IS NOT NULL AND clamped < lowest_price THEN 'below'
                          ELSE 'inside' END AS outcome FROM clamped) GROUP BY outcome"""
REPRICE_RECENT_PRODUCTS = f"{RECENT} {REPORT}"
REPRICE_ALL_PRODUCTS = f"{_priced('cand AS (SELECT DISTINCT product_id FROM latest)')} {REPORT}"
REPRICE_VENDOR_PRODUCTS = f"""{_priced(ACTIVE + ''',
cand AS (SELECT product_id FROM products WHERE user_id = 1
         AND product_id IN (SELECT product_id FROM active))''')} {REPORT}"""
REPRICE_POINT_IN_TIME = f"""{_priced(TOP, src='pit_orders').replace(
    'WITH ', f'WITH pit_orders AS (SELECT * FROM order_snapshots WHERE ingested_at <= {CUTOFF}),', 1)} {REPORT}"""

LEGACY_SCALED = f"""{FEATURES_AVERAGED_ROWS},
scaled AS (SELECT * REPLACE (product_score / 5e0 AS product_score, shop_score / 5e0 AS shop_score)
           FROM features)"""
REPRICE_LEGACY_AVERAGED = f"""WITH {LEGACY_SCALED},{_current()},
keyed AS (SELECT *, '0000' AS model_key FROM scaled),{_network('keyed', 'model')},{PRICE} {REPORT}"""

REPRICE_KEYED_MODELS = f"""WITH {_latest()},{TOP},{_features()},
current AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model_key
            ORDER BY version DESC) AS rn FROM models) WHERE rn = 1),
keyed AS (SELECT f.*, CASE WHEN c.model_key IS NOT NULL THEN c.model_key ELSE '0000' END AS model_key
          FROM features f LEFT JOIN current c ON CAST(f.product_id AS VARCHAR) = c.model_key),
{_network('keyed', 'current')},{PRICE},
used AS (SELECT DISTINCT k.product_id, k.model_key, c.version FROM keyed k JOIN current c USING (model_key))
SELECT p.product_id, u.model_key, u.version, q.current_price AS old_price, p.new_price
FROM prices p JOIN products q USING (product_id) JOIN used u USING (product_id)"""

KEYED_MODEL_COVERAGE = f"""WITH {_latest()},{TOP},{_features()},
current AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model_key
            ORDER BY version DESC) AS rn FROM models) WHERE rn = 1),
served AS (SELECT DISTINCT f.product_id, CASE WHEN c.model_key IS NOT NULL THEN 'own' ELSE 'default' END AS served_by
           FROM features f LEFT JOIN current c ON CAST(f.product_id AS VARCHAR) = c.model_key)
SELECT served_by, count(*) AS products, count(*) / sum(count(*)) OVER () AS share
FROM served GROUP BY served_by"""

WRITE_PRICE_UPDATES = f"""{RECENT}
SELECT q.product_id, q.user_id, q.initial_price, q.cost_price,
       coalesce(p.new_price, q.current_price) AS current_price, p.new_price IS NOT NULL AS applied
FROM products q LEFT JOIN prices p USING (product_id)"""

EXPORT_PRICE_JSON = f"{RECENT} SELECT product_id, new_price AS tarPrice, 'success' AS message FROM prices"

PRICE_CHANGES = f"""{RECENT},
changes AS (SELECT p.product_id, q.user_id, q.current_price AS old_price, p.new_price,
                   p.new_price - q.current_price AS change,
                   (p.new_price - q.current_price) / NULLIF(q.current_price, 0) AS change_pct,
                   CASE WHEN p.new_price > q.current_price THEN 'up'
                        WHEN p.new_price < q.current_price THEN 'down'
                        WHEN p.new_price = q.current_price THEN 'same' END AS direction
            FROM prices p JOIN products q USING (product_id))"""
PRICE_CHANGE_REPORT = f"{PRICE_CHANGES} SELECT * FROM changes"
VENDOR_PRICE_CHANGE_SUMMARY = f"""{PRICE_CHANGES}
SELECT user_id, count(*) AS repriced, count(*) FILTER (WHERE direction = 'up') AS raised,
       count(*) FILTER (WHERE direction = 'down') AS lowered, avg(change_pct) AS avg_change_pct
FROM changes GROUP BY user_id"""

BELOW_COST_PRICES = f"""{RECENT}
SELECT p.product_id, q.user_id, q.cost_price, p.new_price, q.cost_price - p.new_price AS shortfall
FROM prices p JOIN products q USING (product_id) WHERE p.new_price < q.cost_price"""

ORPHAN_ORDERS = """
WITH o AS (SELECT product_id, count(DISTINCT order_id) AS orders, min(order_time) AS first_order_time,
                  max(order_time) AS last_order_time FROM order_snapshots GROUP BY product_id),
     p AS (SELECT product_id, count(*) AS promotions FROM promotions GROUP BY product_id)
SELECT product_id, coalesce(o.orders, 0) AS orders, coalesce(p.promotions, 0) AS promotions,
       o.first_order_time, o.last_order_time
FROM o FULL OUTER JOIN p USING (product_id)
WHERE product_id NOT IN (SELECT product_id FROM products)"""

NON_CANDIDATE_PRODUCTS = f"""WITH {_latest()},
s AS (SELECT product_id, count(order_time) AS timed FROM order_snapshots GROUP BY product_id)
SELECT q.product_id, CASE WHEN s.product_id IS NULL THEN 'no_orders' WHEN s.timed = 0 THEN 'no_order_time'
                          ELSE 'period_over' END AS reason
FROM products q LEFT JOIN s USING (product_id)
WHERE q.product_id NOT IN (SELECT product_id FROM latest)"""

LATE_ORDER_AUDIT = """
SELECT CAST(order_time AS DATE) AS order_date, count(*) AS orders,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_time) > 86400000000) AS late_orders,
       max(epoch_us(ingested_at) - epoch_us(order_time)) / 3600000000e0 AS max_delay_hours
FROM (SELECT DISTINCT * FROM order_snapshots WHERE order_time IS NOT NULL) GROUP BY 1"""

PROMOTION_COVERAGE_BY_VENDOR = f"""WITH {ACTIVE}
SELECT user_id, count(*) AS products,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM active)) AS promoted,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM active)) / count(*) AS share
FROM products WHERE user_id IS NOT NULL GROUP BY user_id"""

FEATURE_DRIFT_VS_MODEL = f"""WITH {_latest()},{TOP},{_features()},{_current()},
means AS (SELECT {', '.join(f'avg({c}) AS {c}' for c in FEATURES)} FROM features),
stacked AS (SELECT * FROM (VALUES {', '.join(f"({i + 1}, '{c}')" for i, c in enumerate(FEATURES))}) v(i, feature))
SELECT s.feature,
       CASE s.i {' '.join(f'WHEN {i + 1} THEN m.{c}' for i, c in enumerate(FEATURES))} END AS candidate_mean,
       model.feature_mean[s.i] AS model_mean,
       CASE WHEN model.feature_std[s.i] = 0 THEN NULL ELSE
         (CASE s.i {' '.join(f'WHEN {i + 1} THEN m.{c}' for i, c in enumerate(FEATURES))} END
          - model.feature_mean[s.i]) / model.feature_std[s.i] END AS shift
FROM stacked s, means m, model"""

COUNT_NON_NULL = """
SELECT count(*) AS rows, count(order_time) AS order_time, count(inventory_rate) AS inventory_rate,
       count(product_score) AS product_score, count(vendor_score) AS vendor_score,
       count(effect_time_left) AS effect_time_left FROM order_snapshots"""

FEATURE_NULL_AUDIT = f"""WITH {_latest()},{TOP},{_features()},
flags AS (SELECT product_id, {', '.join(f'({c} IS NULL OR isnan({c})) AS {c}' for c in FEATURES)},
                 ({MISSING}) AS "any" FROM features),
long AS (UNPIVOT flags ON {', '.join(FEATURES)}, "any" INTO NAME feature VALUE is_null)
SELECT feature, count(*) FILTER (WHERE is_null) AS null_rows,
       count(DISTINCT product_id) FILTER (WHERE is_null) AS products FROM long GROUP BY feature"""

CLIP_SCORE = """
SELECT order_id, CASE WHEN effect_time_left < 0 THEN 0e0 WHEN effect_time_left > 1 THEN 1e0
                      ELSE effect_time_left END AS clipped
FROM (SELECT DISTINCT * FROM order_snapshots)"""

SCALE_RATINGS = f"""
SELECT order_id, product_score / 5e0 AS product_score, {SHOP} / 5e0 AS shop_score,
       NOT (vendor_score IS NOT NULL AND {SHOP} IS NULL) AS vendor_score_valid
FROM (SELECT DISTINCT * FROM order_snapshots)"""

COST_FROM_MARGIN = "SELECT product_id, initial_price, initial_price * 8e-1 AS product_cost FROM products"

DAILY_PAY_COUNTS_FROM_ORDERS = """
SELECT p.user_id, CAST(o.order_time AS DATE) AS trade_date, count(DISTINCT o.order_id) AS pay_count
FROM order_snapshots o JOIN products p USING (product_id)
WHERE o.order_time IS NOT NULL AND p.user_id IS NOT NULL GROUP BY 1, 2"""

VALIDATE_ORDER_SNAPSHOTS = f"""
SELECT order_id, product_id, order_time, inventory_rate, product_score, {SHOP} AS vendor_score,
       effect_time_left, ingested_at
FROM (SELECT DISTINCT * FROM order_snapshots)
WHERE order_time IS NOT NULL AND NOT coalesce(isnan(inventory_rate), false)
  AND NOT (vendor_score IS NOT NULL AND {SHOP} IS NULL)"""


def _parsed(defaults: bool = False) -> str:
    value = ("CASE WHEN fl[{i}] = '' THEN 0e0 ELSE CAST(fl[{i}] AS DOUBLE) END" if defaults
             else "CAST(fl[{i}] AS DOUBLE)")
    ok = (f"list_bool_and(list_transform(fl, lambda s: s = '' OR regexp_full_match(s, '{DEC}')))"
          if defaults else f"list_bool_and(list_transform(fl, lambda s: regexp_full_match(s, '{DEC}')))")
    cols = ", ".join(value.format(i=i + 1) + f" AS {c}" for i, c in enumerate(TRAINING))
    extra = ", CAST(len(list_filter(fl, lambda s: s = '')) AS INTEGER) AS defaulted" if defaults else ""
    return f"""
lines AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS txt FROM training_csv_lines
          WHERE line_no > 1),
split AS (SELECT file_name, line_no, list_transform(string_split(txt, ','),
                 lambda s: regexp_replace(trim(s), '^"(.*)"$', '\\1')) AS fl
          FROM lines WHERE txt <> ''),
parsed AS (SELECT file_name, line_no, {cols}{extra} FROM split WHERE len(fl) = 7 AND {ok}),
parts AS (SELECT *, regexp_extract(file_name, '^train_data/([^/]+)/', 1) AS model_key,
                 regexp_extract(file_name, '_(clean|train|test)\\.csv$', 1) AS kind FROM parsed)"""


PARSE_TRAINING_CSV = f"WITH {_parsed()} SELECT * FROM parsed"
PARSE_CSV_WITH_DEFAULTS = f"WITH {_parsed(True)} SELECT * FROM parsed"
SPLIT_FEATURES_LABEL = f"""WITH {_parsed()}
SELECT file_name, line_no, [{', '.join(FEATURES)}] AS features, target_price AS label FROM parsed"""

INGEST_TRAINING_FILES = f"""WITH {_parsed()},
all_lines AS (SELECT file_name, count(*) AS lines FROM training_csv_lines GROUP BY file_name),
empty AS (SELECT file_name, count(*) AS empties FROM training_csv_lines
          WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') = '' GROUP BY file_name),
loaded AS (SELECT file_name, count(*) AS loaded FROM parsed GROUP BY file_name)
SELECT a.file_name, regexp_extract(a.file_name, '^train_data/([^/]+)/', 1) AS model_key,
       regexp_extract(a.file_name, '_(clean|train|test)\\.csv$', 1) AS kind, a.lines,
       coalesce(l.loaded, 0) AS loaded,
       a.lines - 1 - coalesce(l.loaded, 0) - coalesce(e.empties, 0) AS rejected
FROM all_lines a LEFT JOIN loaded l USING (file_name) LEFT JOIN empty e USING (file_name)"""

STATS = f"""
stats AS (SELECT count(*) AS n, {', '.join(f'avg({c}) AS {c}__mean, stddev_samp({c}) AS {c}__sd' for c in TRAINING)}
          FROM parts WHERE model_key = '0000' AND kind = 'clean')"""

TRAINING_COLUMN_STATS = f"""WITH {_parsed()},{STATS}
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, n, {c}__mean AS mean, {c}__sd AS stddev FROM stats" for c in TRAINING)}"""

STANDARDIZED = f"""{_parsed()},{STATS},
z AS (SELECT p.file_name, p.line_no, p.kind,
             {', '.join(f'CASE WHEN s.{c}__sd = 0 THEN NULL ELSE (p.{c} - s.{c}__mean) / s.{c}__sd END AS {c}' for c in TRAINING)}
      FROM parts p, stats s WHERE p.model_key = '0000' AND p.kind IN ('train', 'test'))"""

STANDARDIZE_TRAINING = f"WITH {STANDARDIZED} SELECT * FROM z"

ORDERED_BATCHES = f"""WITH {STANDARDIZED}
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1) // 100 AS batch_id
FROM z WHERE kind = 'test'"""

CURRENT_MODEL_VERSIONS = """
SELECT model_key, version, saved_at, test_mse FROM (
  SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY version DESC) AS rn FROM models)
WHERE rn = 1"""

EVALUATE_MODEL_MSE = f"""WITH {_parsed()},{_current()},
keyed AS (SELECT *, '0000' AS model_key FROM parts WHERE model_key = '0000' AND kind = 'test'),
{_network('keyed', 'model')}
SELECT '0000' AS model_key, (SELECT version FROM model) AS version, count(*) AS n_rows,
       avg(power(out - (target_price - (SELECT label_mean FROM model)) / (SELECT label_std FROM model), 2)) AS mse
FROM scored"""

EVALUATE_KEYED_MODELS = f"""WITH {_parsed()},
current AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model_key
            ORDER BY version DESC) AS rn FROM models) WHERE rn = 1),
test AS (SELECT * RENAME (model_key AS test_key) FROM parts WHERE kind = 'test'),
keyed AS (SELECT t.*, CASE WHEN c.model_key IS NOT NULL THEN c.model_key ELSE '0000' END AS model_key
          FROM test t LEFT JOIN current c ON t.test_key = c.model_key),
{_network('keyed', 'current')}
SELECT s.test_key AS model_key, s.model_key AS model_used, c.version, count(*) AS n_rows,
       avg(power(s.out - (s.target_price - c.label_mean) / c.label_std, 2)) AS mse
FROM scored s JOIN current c USING (model_key) GROUP BY 1, 2, 3"""

EXPAND_COUNTS = """
SELECT user_id, trade_date, CAST(seq AS BIGINT) AS seq, pay_count AS total_pay
FROM (SELECT DISTINCT * FROM daily_pay_counts WHERE pay_count > 0),
     LATERAL (SELECT unnest(generate_series(1, pay_count)) AS seq)"""

# Streaming jobs end in the same state as their batch counterparts.
STREAM_LATEST_ORDERS = LATEST_ORDER_SNAPSHOT
STREAM_DAILY_ORDER_COUNTS = DAILY_PAY_COUNTS_FROM_ORDERS
STREAM_VALIDATE_ORDERS = VALIDATE_ORDER_SNAPSHOTS
STREAM_REPRICE_NEW_ORDERS = f"{_priced('cand AS (SELECT DISTINCT product_id FROM latest)')} SELECT product_id, new_price AS current_price FROM prices"

PROMOTION_ORDER_UPLIFT = """
WITH placed AS (
    SELECT DISTINCT order_id, product_id, order_time FROM order_snapshots WHERE order_time IS NOT NULL
), counted AS (
    SELECT p.promotion_id, p.product_id,
        count(DISTINCT o.order_id) FILTER (o.order_time >= p.effect_time) AS orders_during,
        count(DISTINCT o.order_id) FILTER (o.order_time < p.effect_time) AS orders_before
    FROM promotions p LEFT JOIN placed o ON o.product_id = p.product_id
        AND o.order_time BETWEEN p.effect_time - (p.expire_time - p.effect_time) AND p.expire_time
    WHERE p.effect_time < p.expire_time
    GROUP BY ALL
)
SELECT *, orders_during / nullif(orders_before, 0) AS uplift FROM counted
"""


EFFECTIVE_PRICE_BANDS = """
WITH v AS (SELECT product_id, effect_time AS s, expire_time + INTERVAL 1 MICROSECOND AS e,
                  CASE WHEN isnan(highest_price) THEN NULL ELSE highest_price END AS hi,
                  CASE WHEN isnan(lowest_price) THEN NULL ELSE lowest_price END AS lo
           FROM promotions WHERE effect_time <= expire_time),
moments AS (SELECT product_id, s AS t FROM v UNION SELECT product_id, e FROM v),
stretches AS (SELECT product_id, t, lead(t) OVER (PARTITION BY product_id ORDER BY t) AS u FROM moments),
banded AS (SELECT m.product_id, t, u, min(hi) AS hi, CASE WHEN count(lo) = count(*) THEN min(lo) END AS lo
           FROM stretches m JOIN v ON m.product_id = v.product_id AND s <= t AND t < e GROUP BY m.product_id, t, u),
marked AS (SELECT *, CASE WHEN lag(u) OVER w = t AND lag(hi) OVER w IS NOT DISTINCT FROM hi
                               AND lag(lo) OVER w IS NOT DISTINCT FROM lo THEN 0 ELSE 1 END AS new
           FROM banded WINDOW w AS (PARTITION BY product_id ORDER BY t)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY product_id ORDER BY t) AS period FROM marked)
SELECT product_id, min(t) AS valid_from, max(u) - INTERVAL 1 MICROSECOND AS valid_to,
       any_value(hi) AS highest_price, any_value(lo) AS lowest_price
FROM numbered GROUP BY product_id, period"""

ORDER_PRICE_BANDS = f"""
SELECT o.order_id, o.product_id, o.order_time, b.valid_from AS band_from, b.highest_price, b.lowest_price
FROM (SELECT DISTINCT order_id, product_id, order_time FROM order_snapshots) o
LEFT JOIN ({EFFECTIVE_PRICE_BANDS}) b ON o.product_id = b.product_id AND o.order_time BETWEEN b.valid_from AND b.valid_to"""

WEEKLY_RUNS = [dt.datetime(2025, 1, 13) + dt.timedelta(days=7 * i) for i in range(38)]

REPRICE_PRICE_HISTORY = f"""
WITH runs AS ({" UNION ALL ".join(
    f"SELECT TIMESTAMP '{t}' AS run_time, product_id, old_price AS stored, new_price FROM ("
    + REPRICE_POINT_IN_TIME.replace(CUTOFF, f"TIMESTAMP '{t}'") + ")" for t in WEEKLY_RUNS)})
SELECT run_time, product_id, new_price, CASE WHEN row_number() OVER w = 1 THEN stored ELSE lag(new_price) OVER w END AS old_price
FROM runs WINDOW w AS (PARTITION BY product_id ORDER BY run_time)"""

REPRICE_WITHIN_MARKDOWN_BUDGET = f"""
WITH priced AS (SELECT r.*, user_id, user_id IS NOT NULL AND coalesce(old_price > 0 AND NOT isnan(old_price), false) AS counted
                FROM ({REPRICE_ALL_PRODUCTS}) r JOIN products USING (product_id)),
marked AS (SELECT *, greatest(old_price - new_price, 0) AS m FROM priced WHERE counted),
budgets AS (SELECT user_id, 0.2e0 * sum(old_price) AS budget FROM marked GROUP BY user_id HAVING sum(m) > 0.2e0 * sum(old_price)),
parted AS (SELECT user_id, budget, sum(m) OVER w - m AS shallower, sum(old_price) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS deeper
           FROM marked JOIN budgets USING (user_id) WINDOW w AS (PARTITION BY user_id ORDER BY m / old_price, product_id)),
limits AS (SELECT user_id, max((budget - shallower) / deeper) AS markdown_limit FROM parted GROUP BY user_id)
SELECT product_id, p.user_id, old_price, CASE WHEN counted THEN markdown_limit END AS markdown_limit,
       CASE WHEN counted AND old_price - new_price > markdown_limit * old_price THEN old_price * (1 - markdown_limit) ELSE new_price END AS new_price
FROM priced p LEFT JOIN limits l ON p.user_id = l.user_id"""

PRICE_SCHEDULE = f"""{_priced('cand AS (SELECT DISTINCT product_id FROM latest)', src='arrived').replace(
    'WITH ', f'WITH arrived AS (SELECT * FROM order_snapshots WHERE ingested_at <= {AS_OF}),', 1)},
predicted AS (SELECT product_id, min(clamped) AS p FROM clamped WHERE clamped IS NOT NULL GROUP BY product_id),
bands AS ({EFFECTIVE_PRICE_BANDS}),
moments AS (SELECT product_id, {AS_OF} AS t FROM predicted
            UNION SELECT product_id, valid_from FROM bands WHERE valid_from > {AS_OF}
            UNION SELECT product_id, valid_to + INTERVAL 1 MICROSECOND FROM bands WHERE valid_to >= {AS_OF}),
planned AS (SELECT m.product_id, t, CASE WHEN p > highest_price THEN highest_price WHEN p < lowest_price THEN lowest_price
                                         ELSE round_even(p, 0) END AS price
            FROM moments m JOIN predicted USING (product_id)
            LEFT JOIN bands b ON b.product_id = m.product_id AND t BETWEEN valid_from AND valid_to),
changes AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY t) AS earlier FROM planned)
SELECT product_id, t AS valid_from, lead(t) OVER (PARTITION BY product_id ORDER BY t) - INTERVAL 1 MICROSECOND AS valid_to, price
FROM changes WHERE earlier IS DISTINCT FROM price"""

STREAM_IDLE_PRODUCT_ALERTS = """
WITH sold AS (SELECT DISTINCT product_id, order_time AS t, order_time + INTERVAL 30 DAY AS due FROM order_snapshots WHERE order_time IS NOT NULL),
known AS (SELECT DISTINCT product_id, ingested_at, max(order_time) OVER (PARTITION BY product_id ORDER BY ingested_at) AS latest FROM order_snapshots)
SELECT s.product_id, t AS last_order_time, due AS alert_time
FROM sold s ASOF JOIN known k ON s.product_id = k.product_id AND due >= ingested_at
WHERE latest = t AND due <= (SELECT max(ingested_at) FROM order_snapshots)"""
