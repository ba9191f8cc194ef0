"""DuckDB reference queries for the churn jobs that do not require a fitted tree."""

from habitlens.plans.steps_sql import CHURN_EXAMPLES, flag, fold

_BASELINE_PREDICTIONS = f"""(
    SELECT coalesce(district, 'unknown') AS district, {flag("churn")} = 1 AS left_us,
           service_calls / 6 > 0.5 AS flagged
    FROM subscribers WHERE isfinite(service_calls)
)"""

_CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND left_us) AS tp, count(*) FILTER (flagged AND NOT left_us) AS fp,
    count(*) FILTER (NOT flagged AND left_us) AS fn, count(*) FILTER (NOT flagged AND NOT left_us) AS tn
"""

FEATURE_VECTORS = f"SELECT * FROM {CHURN_EXAMPLES}"

SUBSCRIBER_FOLDS = (
    f"SELECT subscriber_id, {fold('subscriber_id')} AS fold FROM subscribers"
)

BASELINE_METRICS = f"""
SELECT tp, fp, fn, tn, (tp + tn) / n AS accuracy, (r + specificity) / 2 AS roc_auc,
       CASE WHEN roc_auc IS NULL THEN NULL WHEN p IS NULL THEN (1 + b) / 2
            ELSE r * (1 + p) / 2 + (1 - r) * (p + b) / 2 END AS pr_auc
FROM (
    SELECT *, nullif(tp + fp + fn + tn, 0) AS n, tp / nullif(tp + fn, 0) AS r, tp / nullif(tp + fp, 0) AS p,
           tn / nullif(tn + fp, 0) AS specificity, (tp + fn) / n AS b
    FROM (SELECT {_CONFUSION_COUNTS} FROM {_BASELINE_PREDICTIONS})
)
"""

DISTRICT_REPORT = f"""
SELECT district, tp + fp + fn + tn AS n_examples, tp + tn AS n_correct, n_correct / n_examples AS accuracy,
       above / below AS roc_auc,
       district || ',AUC = ' || points // 100 || '.' || lpad((points % 100)::VARCHAR, 2, '0') || '%' AS report
FROM (
    SELECT *, tp::HUGEINT * (tn + fp) + tn::HUGEINT * (tp + fn) AS above,
           nullif(2::HUGEINT * (tp + fn) * (tn + fp), 0) AS below,
           10000 * above // below + (2 * (10000 * above % below) >= below)::INT AS points
    FROM (SELECT district, {_CONFUSION_COUNTS} FROM {_BASELINE_PREDICTIONS} GROUP BY district)
)
"""


def _impurity_sql(n: str, n_positive: str) -> str:
    p = f"(({n_positive}) / ({n}))"
    q = f"((({n}) - ({n_positive})) / ({n}))"
    entropy = " + ".join(
        f"CASE WHEN {prob} > 0 THEN -{prob} * log2({prob}) ELSE 0 END"
        for prob in (p, q)
    )
    return f"CASE impurity WHEN 'gini' THEN 2 * {p} * {q} ELSE {entropy} END"


BEST_SPLITS = f"""
WITH candidates AS (
    SELECT DISTINCT feature_no, threshold, count(*) OVER up_to AS n_left, sum(label) OVER up_to AS p_left,
           count(*) OVER whole AS n, sum(label) OVER whole AS p
    FROM (
        SELECT label, unnest(features) AS threshold, (generate_subscripts(features, 1) - 1)::INT AS feature_no
        FROM {CHURN_EXAMPLES}
    )
    WINDOW whole AS (PARTITION BY feature_no), up_to AS (PARTITION BY feature_no ORDER BY threshold)
)
SELECT impurity, feature_no, threshold,
       {_impurity_sql("n", "p")} - n_left / n * {_impurity_sql("n_left", "p_left")}
           - (n - n_left) / n * {_impurity_sql("n - n_left", "p - p_left")} AS gain,
       n_left, n - n_left AS n_right
FROM candidates, (VALUES ('entropy'), ('gini')) AS impurities(impurity)
WHERE n_left < n
QUALIFY row_number() OVER (PARTITION BY impurity, feature_no ORDER BY round(gain, 12) DESC, threshold) = 1
"""
