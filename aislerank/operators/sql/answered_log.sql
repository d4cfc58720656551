SELECT DISTINCT * FROM serve_log WHERE http_status = 200
