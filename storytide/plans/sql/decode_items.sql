-- uses: decoded_items
SELECT response_id, item_id, item IS NOT NULL AS decoded, item['id']::BIGINT AS id,
    item['type'] AS type, item['by'] AS "by", item['time']::BIGINT AS time, item['text'] AS text,
    item['dead']::BOOLEAN AS dead, item['deleted']::BOOLEAN AS deleted,
    item['parent']::BIGINT AS parent, (item['kids'] ->> '$[*]')::BIGINT[] AS kids,
    item['url'] AS url, item['score']::INT AS score, item['title'] AS title,
    item['descendants']::INT AS descendants
FROM decoded_items WHERE status BETWEEN 200 AND 299
