SELECT count(*) AS row_count FROM current_docs
