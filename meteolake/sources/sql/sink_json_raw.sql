SELECT * FROM current_docs
