-- The silver data columns of each row of current_docs.
-- uses: current_rows
SELECT id AS doc_id, * EXCLUDE (origin, id) FROM current_rows WHERE origin = 'document'
