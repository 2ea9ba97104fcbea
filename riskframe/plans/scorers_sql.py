"""DuckDB reference queries for the scoring model evaluation jobs."""

from riskframe.plans.shared_sql import AGE_GROUP, SCORES, unpivot_sql


def _curve_points_sql(table: str = "usable", keys: str = "model_name") -> str:
    return f"""
    points AS (
        SELECT {keys}, score AS threshold, count(*) FILTER (defaulted = 1) AS pos,
               count(*) FILTER (defaulted = 0) AS neg,
               (sum(pos) OVER downwards)::BIGINT AS tp, (sum(neg) OVER downwards)::BIGINT AS fp,
               (sum(pos) OVER (PARTITION BY {keys}))::BIGINT AS defaults,
               (sum(neg) OVER (PARTITION BY {keys}))::BIGINT AS non_defaults,
               tp / nullif(defaults, 0) AS tpr, fp / nullif(non_defaults, 0) AS fpr
        FROM {table} GROUP BY {keys}, score WINDOW downwards AS (PARTITION BY {keys} ORDER BY score DESC))"""


def _auc_sql(table: str = "usable", keys: str = "model_name") -> str:
    """Build CTEs that compute ROC AUC from the Mann-Whitney rank sum."""
    return f"""
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank
        FROM {table}),
    areas AS (
        SELECT {keys}, count(*) AS n, count(*) FILTER (defaulted = 1) AS n_defaults,
               (sum(mean_rank * defaulted) - n_defaults * (n_defaults + 1) / 2)
                   / nullif(n_defaults * (n - n_defaults), 0) AS auc
        FROM ranked GROUP BY {keys})"""


def _latest_scores_sql(table: str, model_name: str) -> str:
    return f"""SELECT * FROM {table} WHERE model_name = '{model_name}'
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, score_id DESC) = 1"""


CLASS_PROBABILITIES = """
SELECT score_id, CASE WHEN probability[1] BETWEEN 0 AND 1 THEN probability[1] END AS p_no_default,
       CASE WHEN probability[2] BETWEEN 0 AND 1 THEN probability[2] END AS p_default
FROM risk_scores
"""

SCORED_PAIRS = """
SELECT score_id, model_name, defaulted::DOUBLE AS label,
       CASE WHEN probability[2] BETWEEN 0 AND 1 THEN probability[2] END AS score, (score > 0.5)::DOUBLE AS prediction
FROM risk_scores
"""

CONFUSION_MATRIX = f"""
WITH {SCORES},
    cells AS (
        SELECT model_name, defaulted::DOUBLE AS label, (score > 0.5)::DOUBLE AS prediction, count(*) AS n
        FROM usable GROUP BY ALL),
    classes AS (SELECT model_name, label FROM cells UNION SELECT model_name, prediction FROM cells),
    grid AS (SELECT model_name, a.label, b.label AS prediction FROM classes a JOIN classes b USING (model_name))
SELECT model_name, label, prediction, coalesce(n, 0) AS n
FROM grid LEFT JOIN cells USING (model_name, label, prediction)
"""

ACCURACY = f"""
WITH {SCORES}
SELECT model_name, count(*) AS n, count(*) FILTER ((score > 0.5)::INT = defaulted) AS n_correct,
       n_correct / n AS accuracy, greatest(avg(defaulted), 1 - avg(defaulted)) AS majority_rate
FROM usable GROUP BY model_name
"""

PR_CURVE = f"""
WITH {SCORES}, {_curve_points_sql()}
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS precision, tpr AS recall FROM points
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM usable
"""

ROC_CURVE = f"""
WITH {SCORES}, {_curve_points_sql()}
(SELECT model_name, threshold, fpr, tpr FROM points
 WINDOW upwards AS (PARTITION BY model_name ORDER BY threshold)
 QUALIFY lag(pos) OVER upwards IS NULL OR lead(pos) OVER upwards IS NULL
         OR pos <> lag(pos) OVER upwards OR neg <> lag(neg) OVER upwards)
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM usable
"""

PLOTTABLE_CURVES = f"""
WITH {SCORES}, {_curve_points_sql()},
    stepped AS (SELECT *, unnest(range(201))::INT AS step FROM points WHERE defaults > 0 AND non_defaults > 0)
SELECT model_name, 'roc' AS curve, step, step / 200 AS x,
       coalesce(max(tpr) FILTER (200 * fp <= step * non_defaults), 0) AS y
FROM stepped GROUP BY model_name, step
UNION ALL
SELECT model_name, 'pr', step, step / 200,
       CASE WHEN step = 0 THEN 1 ELSE max(tp / (tp + fp)) FILTER (200 * tp >= step * defaults) END
FROM stepped GROUP BY model_name, step
"""

ROC_AUC = f"WITH {SCORES}, {_auc_sql()} SELECT * FROM areas"

AUC_BY_BRANCH = f"""
WITH {SCORES},
    located AS (SELECT usable.*, branch_id FROM usable LEFT JOIN card_accounts USING (id)),
    {_auc_sql("located", "model_name, branch_id")}, {_curve_points_sql("located", "model_name, branch_id")},
    gaps AS (SELECT model_name, branch_id, max(abs(tpr - fpr)) AS ks FROM points GROUP BY ALL)
SELECT areas.*, ks
FROM areas JOIN gaps ON areas.model_name = gaps.model_name AND areas.branch_id IS NOT DISTINCT FROM gaps.branch_id
"""

ERROR_RATES_BY_SEGMENT = f"""
WITH {SCORES},
    holders AS (SELECT *, {AGE_GROUP} AS age_group, (score > 0.5)::INT AS flagged
                FROM usable JOIN card_accounts USING (id))
SELECT model_name, name AS dimension, coalesce(value, 'unknown') AS segment, count(*) AS n,
       avg(flagged) AS flagged_rate, avg(flagged) FILTER (defaulted = 0) AS false_positive_rate,
       avg(1 - flagged) FILTER (defaulted = 1) AS false_negative_rate
FROM ({unpivot_sql("holders", ["sex", "education", "marriage", "age_group"], "model_name, flagged, defaulted", "VARCHAR")})
GROUP BY ALL
"""

GAINS_BY_DECILE = f"""
WITH {SCORES},
    ranked AS (
        SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, score_id) - 1)
                      // count(*) OVER (PARTITION BY model_name) AS tenth
        FROM usable),
    deciles AS (
        SELECT model_name, tenth::INT AS decile, count(*) AS n, count(*) FILTER (defaulted = 1) AS n_defaults,
               min(score) AS min_score
        FROM ranked GROUP BY ALL)
SELECT *, sum(n_defaults) OVER (PARTITION BY model_name ORDER BY decile) / nullif(sum(n_defaults) OVER model, 0)
           AS captured_share,
       (n_defaults / n) / nullif(sum(n_defaults) OVER model / sum(n) OVER model, 0) AS lift
FROM deciles WINDOW model AS (PARTITION BY model_name)
"""

CHEAPEST_CUTOFF = f"""
WITH {SCORES}, {_curve_points_sql()},
    candidates AS (
        SELECT model_name, threshold, fp, defaults - tp AS fn, tp + fp AS flagged FROM points
        UNION ALL SELECT DISTINCT model_name, NULL, 0, defaults, 0 FROM points),
    priced AS (SELECT *, unnest([1, 5, 20]) AS miss_cost FROM candidates)
SELECT model_name, miss_cost, threshold, fp, fn, fp + miss_cost * fn AS cost FROM priced
QUALIFY row_number() OVER (PARTITION BY model_name, miss_cost ORDER BY fp + miss_cost * fn, flagged) = 1
"""

CALIBRATION_TABLE = f"""
WITH {SCORES}
SELECT model_name, least(floor(10 * score), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(defaulted) AS default_rate, avg((score - defaulted) ** 2) AS brier
FROM usable GROUP BY ALL
"""

SCORER_SWAP_SETS = f"""
WITH {SCORES},
    scorecard AS ({_latest_scores_sql("usable", "scorecard")}), challenger AS ({_latest_scores_sql("usable", "challenger")})
SELECT scorecard.score > 0.5 AS scorecard_flag, challenger.score > 0.5 AS challenger_flag, count(*) AS n,
       count(*) FILTER (scorecard.defaulted = 1) AS n_defaults, avg(scorecard.defaulted) AS default_rate
FROM scorecard JOIN challenger USING (id) GROUP BY ALL
"""

RISKIEST_ACCOUNTS_BY_BRANCH = f"""
WITH {SCORES}, scorecard AS ({_latest_scores_sql("valid", "scorecard")})
SELECT branch_id, (row_number() OVER (PARTITION BY branch_id ORDER BY score * bill_amt_sep DESC, id))::INT AS place,
       id, score, bill_amt_sep AS balance, score * bill_amt_sep AS at_risk
FROM card_accounts JOIN scorecard USING (id)
WHERE branch_id IS NOT NULL AND isfinite(bill_amt_sep) AND bill_amt_sep > 0 QUALIFY place <= 20
"""
