"""Reference SQL (DuckDB dialect) stating what several jobs return, over the tables
registered as views under their own names. Tests compare the Spark jobs with these."""

# Prediction rows once each, with a usable score and a 0/1 label.
_LABELLED_LOG = """
WITH log AS (SELECT DISTINCT ON (pred_id) * FROM intent_predictions ORDER BY pred_id),
clean AS (
  SELECT pred_id, model, session_id, scored_at, p_intent AS p, y FROM log
  WHERE p_intent IS NOT NULL AND NOT isnan(p_intent) AND p_intent >= 0 AND p_intent <= 1 AND y IN (0, 1)
)
"""

_SCORE_RUNS = (
    _LABELLED_LOG
    + """,
g AS (
  SELECT model, p, SUM(CASE WHEN y = 1 THEN 1 ELSE 0 END)::BIGINT AS pos,
         SUM(CASE WHEN y = 0 THEN 1 ELSE 0 END)::BIGINT AS neg
  FROM clean GROUP BY model, p
),
r AS (
  SELECT *, SUM(pos) OVER (PARTITION BY model ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
            SUM(neg) OVER (PARTITION BY model ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM g
)
"""
)

AUROC_PER_MODEL = (
    _SCORE_RUNS
    + """
SELECT model, SUM(pos + neg)::BIGINT AS n, SUM(pos)::BIGINT AS positives,
  CASE WHEN SUM(pos) = 0 OR SUM(neg) = 0 THEN NULL
       ELSE SUM(neg * (tp - pos / 2.0)) / (SUM(pos)::DOUBLE * SUM(neg)) END AS auroc
FROM r GROUP BY model
"""
)

AVERAGE_PRECISION_PER_MODEL = (
    _SCORE_RUNS
    + """
SELECT model, SUM(pos + neg)::BIGINT AS n, SUM(pos)::BIGINT AS positives,
  CASE WHEN SUM(pos) = 0 THEN NULL ELSE SUM(pos * tp / (tp + fp)::DOUBLE) / SUM(pos) END AS average_precision
FROM r GROUP BY model
"""
)

BRIER_PER_MODEL = (
    _LABELLED_LOG
    + """
SELECT model, COUNT(*)::BIGINT AS n, AVG((p - y) * (p - y)) AS brier FROM clean GROUP BY model
"""
)

LOG_LOSS_PER_MODEL = (
    _LABELLED_LOG
    + """
SELECT model, COUNT(*)::BIGINT AS n,
  AVG(CASE WHEN y = 1 THEN -ln(least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
           ELSE -ln(1 - least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) END) AS log_loss
FROM clean GROUP BY model
"""
)

ACCURACY_PER_MODEL = (
    _LABELLED_LOG
    + """
SELECT model, COUNT(*)::BIGINT AS n,
  SUM(CASE WHEN (p >= 0.5)::INT = y THEN 1 ELSE 0 END)::BIGINT AS correct,
  SUM(CASE WHEN (p >= 0.5)::INT = y THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS accuracy
FROM clean GROUP BY model
"""
)

PRECISION_RECALL_F1_PER_MODEL = (
    _LABELLED_LOG
    + """,
c AS (
  SELECT model,
    SUM(CASE WHEN p >= 0.5 AND y = 1 THEN 1 ELSE 0 END)::BIGINT AS tp,
    SUM(CASE WHEN p >= 0.5 AND y = 0 THEN 1 ELSE 0 END)::BIGINT AS fp,
    SUM(CASE WHEN p < 0.5 AND y = 1 THEN 1 ELSE 0 END)::BIGINT AS fn
  FROM clean GROUP BY model
),
pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM c
)
SELECT model, tp, fp, fn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""
)

CONFUSION_CELLS_PER_MODEL = (
    _LABELLED_LOG
    + """,
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(y, y_pred)),
models AS (SELECT DISTINCT model FROM clean)
SELECT m.model, cells.y, cells.y_pred,
  (SELECT COUNT(*) FROM clean c WHERE c.model = m.model AND c.y = cells.y AND (c.p >= 0.5)::INT = cells.y_pred)::BIGINT AS n
FROM models m, cells
"""
)

RELIABILITY_PER_MODEL = (
    _LABELLED_LOG
    + """
SELECT model, b / 10.0 AS bin_left, (b + 1) / 10.0 AS bin_right, COUNT(*)::BIGINT AS n,
  AVG(p) AS mean_pred, AVG(y::DOUBLE) AS emp_rate
FROM (SELECT *, least(floor(p * 10), 9)::INT AS b FROM clean) GROUP BY model, b
"""
)

THRESHOLD_DECISIONS = """
WITH log AS (SELECT DISTINCT ON (pred_id) * FROM intent_predictions ORDER BY pred_id)
SELECT pred_id, model, p_intent, (p_intent >= 0.5)::INT AS y_pred FROM log
WHERE p_intent IS NOT NULL AND NOT isnan(p_intent) AND p_intent >= 0 AND p_intent <= 1
"""

TARGET_SESSIONS = """
WITH ok AS (
  SELECT * FROM intent_predictions
  WHERE p_intent IS NOT NULL AND NOT isnan(p_intent) AND p_intent >= 0 AND p_intent <= 1
),
cur AS (
  SELECT model, session_id, arg_max(p_intent, (scored_at, pred_id)) AS p_intent, max(scored_at) AS scored_at
  FROM ok GROUP BY model, session_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY p_intent DESC, session_id ASC) AS rank FROM cur
)
SELECT model, rank::INT AS rank, session_id, p_intent, scored_at FROM ranked WHERE rank <= 1000
"""

# The target's positive-state cells, one row per parent configuration.
_POSITIVE_CELLS = """
WITH pos AS (
  SELECT cell_id, model, parent_states, prob FROM cpt_cells WHERE node = 'intent' AND node_state IN ('1', '1.0')
),
long AS (
  SELECT model, cell_id, prob, ps.variable AS feature, ps.state AS state
  FROM (SELECT model, cell_id, prob, unnest(parent_states) AS ps FROM pos)
),
means AS (SELECT model, COUNT(*) AS n_model, AVG(prob) AS m FROM pos GROUP BY model),
st AS (
  SELECT l.model, feature, state, COUNT(*) AS n_s, AVG(prob) AS e, COUNT(*)::DOUBLE / any_value(n_model) AS w,
         any_value(m) AS m
  FROM long l JOIN means USING (model) GROUP BY l.model, feature, state
)
"""

CPT_STATE_EXPECTATIONS = (
    _POSITIVE_CELLS
    + """
SELECT model, NULL::VARCHAR AS feature, NULL::VARCHAR AS state, n_model::BIGINT AS n_configs, m AS expected_p_intent_1
FROM means
UNION ALL
SELECT model, feature, state, n_s::BIGINT, e FROM st
"""
)

CPT_MUTUAL_INFORMATION = (
    _POSITIVE_CELLS
    + """,
mf AS (SELECT *, SUM(w * e) OVER (PARTITION BY model, feature) AS mfe FROM st)
SELECT model, feature,
  SUM(w * ((CASE WHEN e > 0 THEN e * log2(e / mfe) ELSE 0 END)
         + (CASE WHEN e < 1 THEN (1 - e) * log2((1 - e) / (1 - mfe)) ELSE 0 END))) AS mi_bits
FROM mf GROUP BY model, feature
"""
)

CPT_MARGINAL_EFFECTS = (
    _POSITIVE_CELLS
    + """
SELECT model, feature, state, e AS expected_p_intent_1, e - m AS delta_vs_overall FROM st
"""
)

BN_DEPENDENCIES = """
WITH vars AS (SELECT DISTINCT model, node AS feature FROM cpt_cells WHERE node <> 'intent'),
par AS (
  SELECT DISTINCT model, ps.variable AS feature
  FROM (SELECT model, unnest(parent_states) AS ps FROM cpt_cells WHERE node = 'intent')
)
SELECT v.model, v.feature, (p.feature IS NOT NULL) AS is_parent
FROM vars v LEFT JOIN par p ON v.model = p.model AND v.feature = p.feature
"""

SELECT_FEATURES = """
SELECT session_id, traffic_source, device, prior_purchaser, used_search, applied_filters,
       added_to_cart, reached_checkout, viewed_shipping, intent::INT AS intent
FROM shop_sessions
"""

NORMALIZED_SESSIONS = """
SELECT session_id, visitor_id, session_start, ingested_at,
  nullif(lower(trim(traffic_source)), '') AS traffic_source,
  nullif(lower(trim(device)), '') AS device,
  logged_in, prior_purchaser, used_search, applied_filters, added_to_cart, reached_checkout, viewed_shipping,
  CASE WHEN isnan(browse_value) THEN NULL ELSE browse_value END AS browse_value,
  landing_path, intent
FROM shop_sessions
"""

SESSION_STATUS = """
WITH r AS (
  SELECT session_id, ingested_at, intent,
    row_number() OVER (PARTITION BY session_id, ingested_at) AS copy,
    max(ingested_at) OVER (PARTITION BY session_id) AS latest
  FROM shop_sessions
)
SELECT session_id, ingested_at,
  CASE WHEN copy > 1 THEN 'duplicate'
       WHEN ingested_at < latest THEN 'superseded'
       WHEN intent IN (0, 1) THEN 'accepted'
       ELSE 'bad_label' END AS status
FROM r
"""

# Clean sessions: the latest delivery per session, kept when its label is 0 or 1.
CLEAN_SESSIONS = """
WITH latest AS (SELECT DISTINCT ON (session_id) * FROM shop_sessions ORDER BY session_id, ingested_at DESC)
SELECT * FROM latest WHERE intent IN (0, 1)
"""

STRATIFIED_SPLIT = (
    "WITH clean AS ("
    + CLEAN_SESSIONS
    + """),
counts AS (SELECT intent, COUNT(*)::BIGINT AS n_c FROM clean GROUP BY intent),
q AS (
  SELECT intent, n_c, (SUM(n_c) OVER () + 4) // 5 AS v, n_c // 5 AS base, n_c % 5 AS rem FROM counts
),
q2 AS (
  SELECT *, v - SUM(base) OVER () AS extra, row_number() OVER (ORDER BY rem DESC, intent ASC) AS ord FROM q
),
quota AS (SELECT intent, base + CASE WHEN ord <= extra THEN 1 ELSE 0 END AS quota FROM q2),
ranked AS (
  SELECT session_id, intent,
    row_number() OVER (PARTITION BY intent ORDER BY md5('42:split:' || session_id::VARCHAR), session_id) AS rk
  FROM clean
)
SELECT r.session_id, r.intent, r.rk <= q.quota AS is_validation FROM ranked r JOIN quota q USING (intent)
"""
)

LABEL_CODES = """
WITH v AS (
  SELECT 'traffic_source' AS column_name, nullif(lower(trim(traffic_source)), '') AS value FROM shop_visits
  UNION ALL
  SELECT 'device', nullif(lower(trim(device)), '') FROM shop_visits
),
c AS (SELECT column_name, value, COUNT(*)::BIGINT AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
  (row_number() OVER (PARTITION BY column_name ORDER BY value::BLOB) - 1)::INT AS code, n_rows
FROM c
"""
