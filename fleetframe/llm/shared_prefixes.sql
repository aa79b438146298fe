WITH turns AS (
    SELECT conv_id, turn, length(coalesce(text, '')) AS tokens,
           sha256(concat(length(coalesce(role, '')), ':', role, ':', text)) AS said
    FROM conversations
), paths AS (
    SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS path,
           list(tokens ORDER BY turn NULLS FIRST, said) AS sizes
    FROM turns GROUP BY conv_id
), nodes AS (
    SELECT path[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           (count(*) - 1) * coalesce(min(sizes[depth]), 0) AS saved,
           bool_and(len(path) = depth) AS is_leaf,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(path) = depth) AS ends
    FROM paths, unnest(range(len(path) + 1)) AS depths(depth) GROUP BY ALL
), subtrees AS (
    SELECT prefix[:top] AS prefix, count_if(depth = top + 1)::BIGINT AS n_children,
           count_if(is_leaf)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM nodes, unnest(range(depth + 1)) AS tops(top) GROUP BY ALL
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children,
       n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node JOIN subtrees USING (prefix)
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:-2]
