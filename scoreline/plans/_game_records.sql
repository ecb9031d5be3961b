-- Records of uploaded JSON files with their first failed check (NULL when valid).
file_items AS (
    SELECT batch_id, sport, uploaded_at, content,
           coalesce(json_valid(content) AND json_type(content) = 'ARRAY', false) AS readable
    FROM game_batches
),
file_records AS (
    SELECT b.batch_id, b.sport, b.uploaded_at, i.pos AS position,
           json_extract(b.content, '$[' || i.pos || ']') AS rec
    FROM file_items b,
         LATERAL (SELECT unnest(range(CASE WHEN b.readable THEN json_array_length(b.content) ELSE 0 END::BIGINT)) AS pos) i
),
checked_records AS (
    SELECT *,
           CASE WHEN coalesce(json_type(rec, '$.game_date'), 'NULL') = 'NULL'
                  OR coalesce(json_type(rec, '$.home_team'), 'NULL') = 'NULL'
                  OR coalesce(json_type(rec, '$.away_team'), 'NULL') = 'NULL'
                  OR coalesce(json_type(rec, '$.home_score'), 'NULL') = 'NULL'
                  OR coalesce(json_type(rec, '$.away_score'), 'NULL') = 'NULL'
                  OR coalesce(json_type(rec, '$.points_total'), 'NULL') = 'NULL'
                  OR coalesce(json_type(rec, '$.location'), 'NULL') = 'NULL' THEN 'missing_field'
                WHEN json_type(rec, '$.game_date') <> 'VARCHAR'
                  OR NOT regexp_full_match(rec ->> '$.game_date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  OR try_strptime(rec ->> '$.game_date', '%Y-%m-%d') IS NULL THEN 'bad_date'
                WHEN json_type(rec, '$.home_score') NOT IN ('BIGINT', 'UBIGINT')
                  OR json_type(rec, '$.away_score') NOT IN ('BIGINT', 'UBIGINT')
                  OR TRY_CAST(rec ->> '$.home_score' AS BIGINT) IS NULL
                  OR TRY_CAST(rec ->> '$.away_score' AS BIGINT) IS NULL THEN 'bad_score'
                WHEN json_type(rec, '$.points_total') NOT IN ('BIGINT', 'UBIGINT')
                  OR TRY_CAST(rec ->> '$.points_total' AS BIGINT) IS NULL THEN 'bad_total'
           END AS reason
    FROM file_records
),
game_records AS (
    SELECT c.*,
           CASE WHEN reason IS NULL THEN strptime(rec ->> '$.game_date', '%Y-%m-%d')::DATE END AS game_date,
           rec ->> '$.home_team' AS home_team, rec ->> '$.away_team' AS away_team,
           coalesce(h.canonical, rec ->> '$.home_team') AS c_home,
           coalesce(a.canonical, rec ->> '$.away_team') AS c_away
    FROM checked_records c
    LEFT JOIN alias_map h ON rec ->> '$.home_team' = h.alias
    LEFT JOIN alias_map a ON rec ->> '$.away_team' = a.alias
),
stored_keys AS (
    SELECT DISTINCT r.sport, r.game_date, coalesce(h.canonical, r.home_team) AS c_home,
           coalesce(a.canonical, r.away_team) AS c_away
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
)
