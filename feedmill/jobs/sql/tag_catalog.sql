WITH paths AS (
    SELECT *, unnest(range(1, len(segments) + 1)) AS depth
    FROM (SELECT tag, read_at, string_split(tag, '.') AS segments FROM tag_readings)
), nodes AS MATERIALIZED (
    SELECT array_to_string(segments[1:depth], '.') AS node_path,
           CASE WHEN depth > 1 THEN array_to_string(segments[1:depth - 1], '.') END AS parent_path, depth::INT AS depth,
           bool_or(len(segments) = depth) AS is_tag, count(DISTINCT tag) AS tag_count, count(*) AS reading_count,
           max(read_at) AS last_read_at
    FROM paths GROUP BY ALL)
SELECT node_path, parent_path, depth, is_tag,
       (SELECT count(*) FROM nodes child WHERE child.parent_path = node.node_path) AS child_count,
       tag_count, reading_count, last_read_at
FROM nodes node
