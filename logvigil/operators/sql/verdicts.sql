-- Both deployed detectors' verdicts on the rows of to_score, found by walking every tree.
texts AS (
    SELECT
        id, variant,
        unnest(['ip', 'method', 'path', 'referrer', 'user_agent']) AS field,
        unnest([ip, method, path, referrer, user_agent]) AS term
    FROM to_score
),
feature_values AS MATERIALIZED (
    SELECT
        id, variant,
        unnest(['status', 'size', 'unix_time']) AS feature,
        unnest([status, size, unix_time]::DOUBLE[]) AS number
    FROM to_score
    UNION ALL
    SELECT id, variant, field, coalesce(term_index, terms, 0)
    FROM texts
    LEFT JOIN saved_vocabulary USING (field, term)
    LEFT JOIN (SELECT field, count(*) AS terms FROM saved_vocabulary GROUP BY field) USING (field)
),
left_turns AS MATERIALIZED (
    SELECT DISTINCT
        detector, tree_no, node_no, unnest(left_indices)::DOUBLE AS number, true AS listed
    FROM saved_forest_nodes
),
walk AS (
    SELECT id, variant, unnest((
        SELECT list(struct_pack(detector, tree_no, node_no))
        FROM saved_forest_nodes
        WHERE node_no = 1
    ), recursive := true)
    FROM to_score
    UNION ALL
    SELECT
        id, variant, detector, tree_no,
        2 * node_no + if(
            if(feature IN ('status', 'size', 'unix_time'), number <= threshold, listed), 0, 1
        )
    FROM walk
    JOIN saved_forest_nodes USING (detector, tree_no, node_no)
    JOIN feature_values USING (id, variant, feature)
    LEFT JOIN left_turns USING (detector, tree_no, node_no, number)
),
stops AS (
    SELECT id, variant, detector, tree_no, max(node_no) AS node_no
    FROM walk SEMI JOIN saved_forest_nodes USING (detector, tree_no, node_no)
    GROUP BY ALL
),
votes AS (
    SELECT
        detector, tree_no, node_no,
        generate_subscripts(class_counts, 1) - 1 AS class,
        unnest(class_counts) / list_sum(class_counts) AS vote
    FROM saved_forest_nodes
),
class_scores AS (
    SELECT id, variant, detector, class, sum(vote) AS raw_score, avg(vote) AS probability
    FROM stops JOIN votes USING (detector, tree_no, node_no)
    GROUP BY ALL
),
verdicts AS (
    SELECT
        id, variant, detector,
        first(class ORDER BY round(raw_score, 11) DESC, class)::INTEGER AS prediction,
        max(raw_score) AS raw_score,
        max(probability) AS probability,
        max(probability) FILTER (class = 0) AS normal_probability
    FROM class_scores
    GROUP BY ALL
)
