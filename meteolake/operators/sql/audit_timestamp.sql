-- without the load time
SELECT doc_id, landed_at FROM current_docs
