-- uses: judged_responses, current_fields
SELECT response_id, outcome, current_fields.* EXCLUDE (origin, id, landed_at)
FROM judged_responses LEFT JOIN current_fields ON origin = 'response' AND id = response_id
