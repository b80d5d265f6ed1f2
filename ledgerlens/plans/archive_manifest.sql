-- Archives per year of 2010-2025, without opening them.
WITH files AS (
    SELECT CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
                                      '^dfp_cia_aberta_(\d{4}).*\.zip$', 1), '') AS INTEGER) AS ano,
           length
    FROM archives
), per_year AS (
    SELECT ano, COUNT(*) AS files, SUM(CASE WHEN length > 0 THEN 1 ELSE 0 END) AS nonempty
    FROM files WHERE ano IS NOT NULL GROUP BY ano
)
SELECT CAST(y.range AS INTEGER) AS ano, COALESCE(p.files, 0) AS files,
       CAST(COALESCE(p.nonempty, 0) AS BIGINT) AS nonempty_files,
       COALESCE(p.nonempty, 0) > 0 AS present
FROM range(2010, 2026) y
LEFT JOIN per_year p ON p.ano = y.range
ORDER BY ano
