"""DuckDB reference queries for the training run jobs that do not require YAML parsing."""

_LABELLED_PAIRS = """
pairs AS (FROM holdout_pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL),
classes AS (SELECT run_id, actual AS class FROM pairs UNION SELECT run_id, predicted FROM pairs)"""

CONFUSION_MATRICES = f"""
WITH {_LABELLED_PAIRS}
SELECT run_id, actual, predicted, count(pair_id) AS n
FROM (SELECT run_id, class AS actual FROM classes)
JOIN (SELECT run_id, class AS predicted FROM classes) USING (run_id)
LEFT JOIN pairs USING (run_id, actual, predicted)
GROUP BY ALL
"""

CLASSIFICATION_REPORTS = f"""
WITH {_LABELLED_PAIRS},
scored AS (
    SELECT run_id, class::varchar AS label,
        coalesce(avg((actual = class)::int) FILTER (predicted = class), 0) AS precision_score,
        coalesce(avg((predicted = class)::int) FILTER (actual = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (actual = class) AS support
    FROM classes JOIN pairs USING (run_id)
    GROUP BY run_id, class
)
FROM scored
UNION ALL
SELECT run_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::bigint
FROM scored GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
    sum(support)::bigint
FROM scored GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', avg((actual = predicted)::int) AS share, share, share, count(*)
FROM pairs GROUP BY run_id
"""

LOG_RUN_METRICS = f"""
SELECT run_id,
    'test_' || label || unnest(['_precision', '_recall', '_f1-score']) AS metric_name,
    model_name,
    unnest([precision_score, recall_score, f1_score]) AS metric_value
FROM ({CLASSIFICATION_REPORTS}) JOIN model_runs USING (run_id)
WHERE label <> 'accuracy'
"""

REGISTER_MODEL_VERSIONS = """
SELECT run_id, model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY ended_at, run_id) AS model_version,
    'Staging' AS stage, model_path
FROM model_runs
WHERE model_path <> ''
"""
