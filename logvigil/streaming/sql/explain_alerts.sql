-- uses: payloads, scored_requests
WITH shares AS (
    SELECT tree_no, node_no, feature, class_counts[2] / list_sum(class_counts) AS share
    FROM saved_forest_nodes
    WHERE detector = 'binary'
), roots AS (
    SELECT count(*) AS trees, avg(share) AS baseline FROM shares WHERE node_no = 1
), credits AS (
    SELECT id, parent.feature, sum(child.share - parent.share) AS credit
    FROM walk
    JOIN shares AS child USING (tree_no, node_no)
    JOIN shares AS parent ON parent.tree_no = child.tree_no AND parent.node_no = child.node_no // 2
    WHERE detector = 'binary'
    GROUP BY ALL
), alert_features AS (
    SELECT
        id, probability,
        unnest(['status', 'size', 'unix_time', 'ip', 'method', 'path', 'referrer', 'user_agent'])
            AS feature,
        unnest([status::TEXT, size::TEXT, unix_time::TEXT, ip, method, path, referrer, user_agent])
            AS feature_value
    FROM scored_requests
    WHERE detector = 'binary' AND prediction = 1
)
SELECT
    id AS message_id, feature, feature_value, coalesce(credit, 0) / trees AS contribution,
    baseline, probability,
    contribution >= max(contribution) OVER (PARTITION BY id) - 1e-9 AS is_main
FROM alert_features LEFT JOIN credits USING (id, feature), roots
