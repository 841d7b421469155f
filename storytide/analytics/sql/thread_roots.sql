-- uses: gated_responses
WITH RECURSIVE named AS (
    SELECT item_id, response_id, list_reverse(body ->> '$.*')[
        list_position(list_reverse(json_keys(body)), 'parent')] AS parent
    FROM gated_responses WHERE source = 'item' AND reason IS NULL
), links AS (
    SELECT item_id, arg_min(try_cast(parent AS BIGINT), response_id)
        FILTER (parent SIMILAR TO '[+-]?[0-9]+') AS parent_id
    FROM named GROUP BY item_id HAVING parent_id IS NOT NULL
), chains AS (
    SELECT item_id, [parent_id] AS ancestors FROM links
    WHERE parent_id NOT IN (SELECT item_id FROM links)
    UNION ALL
    SELECT links.item_id, list_append(ancestors, parent_id)
    FROM chains JOIN links ON parent_id = chains.item_id
), below AS (
    SELECT item_id, count(*) AS items FROM (SELECT unnest(ancestors) AS item_id FROM chains)
    GROUP BY item_id
)
SELECT item_id, parent_id, ancestors[1] AS root_id, len(ancestors)::INT AS depth,
    CASE WHEN ancestors IS NOT NULL THEN coalesce(items, 0) END AS replies
FROM links LEFT JOIN chains USING (item_id) LEFT JOIN below USING (item_id)
