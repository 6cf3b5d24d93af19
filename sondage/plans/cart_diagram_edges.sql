-- cart_diagram_edges
WITH docs AS (
  SELECT doc_id, version, body,
    CASE WHEN suffix(file_name, 'cart.json') AND NOT contains(file_name, 'urban') AND NOT contains(file_name, 'rural') THEN 'all'
         WHEN suffix(file_name, 'cart_urban.json') THEN 'urban'
         WHEN suffix(file_name, 'cart_rural.json') THEN 'rural' END AS stratum
  FROM cart_documents
), nodes AS (
  SELECT doc_id, version, stratum, body, unnest(CAST(json_extract(body, '$.nodes') AS JSON[])) AS nd
  FROM docs WHERE stratum IS NOT NULL
), flat AS (
  SELECT doc_id, version, stratum,
    CAST(nd->>'node' AS BIGINT) AS node_id,
    nd->>'var' = '<leaf>' AS is_leaf,
    CASE WHEN nd->>'var' <> '<leaf>' THEN nd->>'var' END AS variable,
    CASE WHEN nd->>'var' <> '<leaf>' THEN CAST(nd->>'ncat' AS INTEGER) END AS ncat,
    CAST(nd->>'index' AS DOUBLE) AS idx,
    CAST(json_extract(nd, '$.counts') AS BIGINT[]) AS class_counts,
    CAST(json_extract(body, '$.ylevels') AS VARCHAR[]) AS ylevels,
    CAST(json_extract(body, '$.xlevels.' || (nd->>'var')) AS VARCHAR[]) AS levels,
    CAST(json_extract(body, '$.csplit') AS INTEGER[][]) AS csplit
  FROM nodes
), tree AS (
  SELECT doc_id, version, stratum, node_id, CAST(floor(log2(node_id)) AS INTEGER) AS depth, is_leaf, variable, ncat,
    CASE WHEN NOT is_leaf AND ncat IN (-1, 1) THEN idx END AS threshold,
    CASE WHEN NOT is_leaf AND ncat NOT IN (-1, 1) THEN list_filter(levels, lambda x, i: csplit[CAST(idx AS INTEGER)][i] = 1) END AS left_levels,
    CASE WHEN NOT is_leaf AND ncat NOT IN (-1, 1) THEN list_filter(levels, lambda x, i: csplit[CAST(idx AS INTEGER)][i] = 3) END AS right_levels,
    class_counts, list_sum(class_counts) AS n,
    ylevels[list_position(class_counts, list_max(class_counts))] AS segment,
    100.0 * list_max(class_counts) / list_sum(class_counts) AS confidence
  FROM flat
)
, chosen AS (
  SELECT * FROM tree WHERE version = (SELECT version FROM dataset_versions ORDER BY created_at DESC LIMIT 1)
    AND stratum IN ('urban', 'rural')
)
SELECT c.stratum, c.node_id AS child_id, p.node_id AS parent_id, p.variable,
  CASE WHEN p.ncat IN (-1, 1) THEN
    CASE WHEN (c.node_id % 2 = 0) = (p.ncat = -1) THEN '<' ELSE '>=' END ELSE 'in' END AS operator,
  CASE WHEN p.ncat IN (-1, 1) THEN p.threshold END AS threshold,
  CASE WHEN p.ncat NOT IN (-1, 1) THEN CASE WHEN c.node_id % 2 = 0 THEN p.left_levels ELSE p.right_levels END END AS levels,
  c.n AS child_n, c.segment AS child_segment, c.is_leaf AS child_is_leaf
FROM chosen c JOIN chosen p ON p.doc_id = c.doc_id AND p.node_id = c.node_id // 2
