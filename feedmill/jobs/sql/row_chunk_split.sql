SELECT split_mode, n // size AS chunk_no, min(n) AS first_row, count(*) AS row_count, min(snap_id) AS first_snap_id,
       max(snap_id) AS last_snap_id
FROM (SELECT *, unnest(['size', 'count']) AS split_mode, unnest([100, (total + 15) // 16]) AS size
      FROM (SELECT snap_id, row_number() OVER (ORDER BY snap_id) - 1 AS n, count(*) OVER () AS total
            FROM quote_snapshots))
GROUP BY ALL
