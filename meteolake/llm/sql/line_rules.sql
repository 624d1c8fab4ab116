WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS run
    FROM placed
    QUALIFY place <= n_words - 4
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS steps (step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(body, chr(10)) AS parts FROM texts)
), ruled AS (
    SELECT
        *,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        len([
            part FOR part IN regexp_extract_all(line, '[\x20\x09-\x0D]([^\x20\x09-\x0D]+)', 1)
            IF regexp_full_match(part, '[|»›>·•]')
        ]) AS separators,
        len(regexp_extract_all(line, '[#*$%&|<>{}\\^~!?]')) - len(regexp_extract_all(line, '[!?]+')) AS stray_marks,
        CASE
            WHEN words = 0 THEN NULL
            WHEN separators >= 2 AND words - separators <= 3 * (separators + 1) OR regexp_full_match(
                line,
                '(?i)\PL*(back to top|click here|contact us|home|(log|sign) ?(in|out|up)|menu'
                || '|(next|previous)( page| post)?|(read|load|show) more|share this|skip to (main )?content)\PL*'
            ) THEN 'navigation'
            WHEN length(line) <= 200 AND regexp_matches(
                line,
                '(?i)(^|\W)((accept( all)?|uses?) cookies|all rights reserved|(cookie|privacy) policy'
                || '|(copyright|©) (\(c\) |© )?\d{4}|enable javascript|licensed under|lorem ipsum'
                || '|released under .{1,40} licen[cs]e|subscribe to our|terms of (service|use))'
            ) THEN 'boilerplate'
            WHEN stray_marks >= 3 AND 10 * stray_marks > length(line) THEN 'punctuation'
            WHEN NOT regexp_matches(line, '[.!?…。！？؟।]') THEN 'punctuation'
        END AS broken
    FROM lines
), cleaned AS (
    SELECT
        doc_id,
        count(*) FILTER (words > 0) - count(DISTINCT line) FILTER (words > 0) AS n_dup_lines,
        coalesce(sum(length(line)) FILTER (broken IS NOT NULL), 0)::BIGINT AS removed_chars,
        count(*) FILTER (broken = 'navigation') AS navigation_lines,
        count(*) FILTER (broken = 'boilerplate') AS boilerplate_lines,
        count(*) FILTER (broken = 'punctuation') AS punctuation_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (broken IS NULL), '') AS clean_text
    FROM ruled
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * removed_chars <= 30 * (removed_chars + length(clean_text)) AS kept,
    removed_chars, navigation_lines, boilerplate_lines, punctuation_lines, clean_text
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
