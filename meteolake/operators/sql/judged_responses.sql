-- Every response with its outcome.
SELECT *, CASE
    WHEN status IS NULL THEN 'no_response'
    WHEN status BETWEEN 400 AND 599 THEN 'http_error'
    WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
    WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN 'accepted'
    ELSE 'bad_json'
END AS outcome
FROM api_responses
