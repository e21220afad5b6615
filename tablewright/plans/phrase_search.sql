WITH lines AS (
    SELECT line_id, file_name, line_no, list_filter(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS words
    FROM text_lines
), phrases AS (
    SELECT phrase, string_split(lower(phrase), ' ') AS parts
    FROM (VALUES ('in the'), ('you know'), ('my heart'), ('I love you'), ('the the')) AS v(phrase)
), counted AS (
    SELECT phrase, line_id, file_name, line_no,
           len(list_filter(range(1, len(words) - len(parts) + 2), lambda i: words[i:i + len(parts) - 1] = parts)) AS n_matches
    FROM lines, phrases
)
SELECT * FROM counted WHERE n_matches > 0
