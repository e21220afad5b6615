-- publication_year_parse: the job's result in plain SQL for DuckDB, over the input tables as views.
SELECT id, original_publication_year, CASE WHEN regexp_full_match(original_publication_year, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(original_publication_year, '^[ \t\n\x0B\f\r]*([+-]?)', 1) || coalesce(nullif(regexp_extract(original_publication_year, '^[ \t\n\x0B\f\r]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS year FROM books
