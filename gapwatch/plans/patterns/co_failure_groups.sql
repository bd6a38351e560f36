-- uses: linked_pairs
WITH RECURSIVE edges AS (
    SELECT unnest([tbl_a, tbl_b]) AS tbl_name, unnest([tbl_b, tbl_a]) AS neighbour FROM linked_pairs
), reached(tbl_name, other) AS (
    SELECT tbl_name, tbl_name FROM edges
    UNION
    SELECT neighbour, other FROM reached JOIN edges USING (tbl_name) WHERE other < neighbour
)
SELECT tbl_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, links
FROM (SELECT tbl_name, min(other) AS group_name FROM reached GROUP BY tbl_name)
JOIN (SELECT tbl_name, count(*) AS links FROM edges GROUP BY tbl_name) USING (tbl_name)
