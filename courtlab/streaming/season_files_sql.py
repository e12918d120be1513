"""DuckDB reference SQL for the ``season_files`` stream's report after all input is processed."""

from courtlab.plans.loading_sql import WITH_CHECKED_LINES

FILE_PROGRESS = f"""{WITH_CHECKED_LINES}
SELECT file_name, TRY_CAST(regexp_extract(file_name, '[0-9]{{4}}') AS INT) AS season,
       count(line_id) - count(reason) AS n_loaded, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND event_type = 'Made Shot') AS n_made
FROM (SELECT DISTINCT file_name FROM season_lines) LEFT JOIN checked USING (file_name)
GROUP BY file_name"""
